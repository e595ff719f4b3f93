-- Brier score, and the share of pairs in which the late flight has the higher score.
-- uses: scored_features
SELECT count(*) AS flight_count, count(*) FILTER (is_high_delay) AS late_flights,
       avg(pow(risk_score - is_high_delay::INT, 2)) AS brier_score,
       (SELECT avg((sign(late.risk_score - other.risk_score) + 1) / 2)
        FROM scored_features late
        JOIN scored_features other ON late.is_high_delay > other.is_high_delay) AS roc_auc
FROM scored_features
