-- Whether each class's share lies within five points of what the quantiles promise.
SELECT export_name, label AS daily_class, row_count, percent / 100 AS expected_share,
       row_count / labelled AS actual_share,
       abs(100 * row_count - percent * labelled) <= 5 * labelled AS passed
FROM (SELECT export_name, label, percent, count(*) FILTER (daily_class = label) AS row_count,
             greatest(count(nullif(daily_class, '')), 1) AS labelled
      FROM score_exports,
           (VALUES ('Difficult', 20), ('Medium', 50), ('Easy', 30)) AS classes(label, percent)
      GROUP BY ALL)
