-- Whether each date's sorted ranks are exactly 1 to n.
SELECT export_name, dep_date, count(*) AS row_count, count(DISTINCT daily_rank) AS distinct_ranks,
       min(daily_rank) AS min_rank, max(daily_rank) AS max_rank,
       list_sort(list(daily_rank)) IS NOT DISTINCT FROM range(1, count(*) + 1) AS passed
FROM score_exports GROUP BY export_name, dep_date
