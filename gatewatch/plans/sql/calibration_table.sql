-- Mean score and real share of late flights in ten bins.
-- uses: scored_features
SELECT bin::INT AS bin_number, count(risk_score) AS flight_count,
       count(*) FILTER (is_high_delay) AS late_flights,
       avg(risk_score) AS mean_score, avg(is_high_delay::INT) AS late_share
FROM range(1, 11) AS bins(bin)
LEFT JOIN scored_features ON risk_score >= (bin - 1) / 10 AND risk_score < if(bin = 10, 2, bin / 10)
GROUP BY ALL
