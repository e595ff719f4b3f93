-- Classes from the 0.2 and 0.7 quantiles of all scores; the lowest scores are Difficult.
-- Positions are counted in tenths, so that a whole position gives exactly that score.
-- uses: predict_probability
WITH cuts AS (
    SELECT [scores[p // 10 + 1] + (scores[(p + 9) // 10 + 1] - scores[p // 10 + 1]) * (p % 10 / 10)
            FOR p IN [2 * last, 7 * last]] AS cut
    FROM (SELECT list_sort(list(risk_score)) AS scores, count(*) - 1 AS last
          FROM predict_probability)
)
SELECT predict_probability.*, cut[1] AS low_cut, cut[2] AS high_cut,
       CASE WHEN low_cut < high_cut AND risk_score <= low_cut THEN 'Difficult'
            WHEN low_cut < high_cut AND risk_score > high_cut THEN 'Easy'
            ELSE 'Medium' END AS daily_class
FROM predict_probability, cuts
