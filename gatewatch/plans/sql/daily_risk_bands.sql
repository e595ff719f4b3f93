-- Classes from each date's 0.3 and 0.8 quantiles; the highest scores are Difficult.
-- uses: predict_probability
WITH cuts AS (
    SELECT dep_date,
           [scores[p // 10 + 1] + (scores[(p + 9) // 10 + 1] - scores[p // 10 + 1]) * (p % 10 / 10)
            FOR p IN [3 * last, 8 * last]] AS cut
    FROM (SELECT dep_date, list_sort(list(risk_score)) AS scores, count(*) - 1 AS last
          FROM predict_probability GROUP BY ALL)
)
SELECT predict_probability.*, cut[1] AS low_cut, cut[2] AS high_cut,
       CASE WHEN low_cut < high_cut AND risk_score >= high_cut THEN 'Difficult'
            WHEN low_cut < high_cut AND risk_score < low_cut THEN 'Easy'
            ELSE 'Medium' END AS daily_class
FROM predict_probability JOIN cuts USING (dep_date)
