-- Cuts and class sizes for nine pairs of quantiles.
-- uses: predict_probability
WITH cuts AS (
    SELECT percent::INT AS percent, percent * last AS p,
           scores[p // 100 + 1]
               + (scores[(p + 99) // 100 + 1] - scores[p // 100 + 1]) * (p % 100 / 100) AS cut
    FROM (SELECT unnest([10, 20, 30, 60, 70, 80]) AS percent,
                 list_sort(list(risk_score)) AS scores, count(*) - 1 AS last
          FROM predict_probability)
)
SELECT low.percent AS low_percent, high.percent AS high_percent,
       low.cut AS low_cut, high.cut AS high_cut,
       count(*) FILTER (low.cut < high.cut AND risk_score <= low.cut) AS difficult_flights,
       count(*) FILTER (low.cut = high.cut OR risk_score > low.cut AND risk_score <= high.cut)
           AS medium_flights,
       count(*) FILTER (low.cut < high.cut AND risk_score > high.cut) AS easy_flights
FROM cuts low JOIN cuts high ON low.percent < 50 AND high.percent > 50
LEFT JOIN predict_probability ON true
GROUP BY ALL
