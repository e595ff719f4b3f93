-- Every export's fault counts and verdict.
-- uses: check_completeness, check_daily_ranks, check_class_shares, check_slack
SELECT *,
       CASE WHEN missing_values > 0 THEN 'completeness'
            WHEN bad_rank_dates > 0 THEN 'ranks'
            WHEN bad_class_shares > 0 THEN 'shares'
            WHEN slack_violations > 0 THEN 'slack' END AS first_failure,
       if(first_failure IS NULL, 'PASS', 'FAIL') AS verdict
FROM (SELECT export_name, max(modified_at) AS modified_at, count(*) AS row_count
      FROM score_exports GROUP BY ALL)
NATURAL JOIN (SELECT export_name, sum(missing_rows)::BIGINT AS missing_values
              FROM check_completeness GROUP BY ALL)
NATURAL JOIN (SELECT export_name, count(*) FILTER (NOT passed) AS bad_rank_dates
              FROM check_daily_ranks GROUP BY ALL)
NATURAL JOIN (SELECT export_name, count(*) FILTER (NOT passed) AS bad_class_shares
              FROM check_class_shares GROUP BY ALL)
NATURAL JOIN (SELECT export_name, slack_violations FROM check_slack)
