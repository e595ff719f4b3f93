-- Z-scores, ranks and classes within each departure airport and date.
-- uses: scored_features
WITH days AS (
    SELECT station, dep_date, mean, deviation,
           [scores[p // 10 + 1] + (scores[(p + 9) // 10 + 1] - scores[p // 10 + 1]) * (p % 10 / 10)
            FOR p IN [3 * last, 8 * last]] AS cut
    FROM (SELECT scheduled_departure_station_code AS station, dep_date, avg(risk_score) AS mean,
                 if(min(risk_score) < max(risk_score), stddev_samp(risk_score), NULL) AS deviation,
                 list_sort(list(risk_score)) AS scores, count(*) - 1 AS last
          FROM scored_features GROUP BY ALL)
)
SELECT flight_row, scheduled_departure_station_code, f.dep_date, risk_score,
       coalesce((risk_score - mean) / deviation, 0) AS risk_z,
       row_number() OVER (
           PARTITION BY station, f.dep_date
           ORDER BY risk_score DESC, sched_turn_slack, transfer_bag_ratio DESC,
                    company_id NULLS LAST, flight_number NULLS LAST, flight_row) AS daily_rank,
       CASE WHEN cut[1] < cut[2] AND risk_score >= cut[2] THEN 'Difficult'
            WHEN cut[1] < cut[2] AND risk_score < cut[1] THEN 'Easy'
            ELSE 'Medium' END AS daily_class
FROM scored_features f
JOIN days ON days.dep_date = f.dep_date
         AND station IS NOT DISTINCT FROM scheduled_departure_station_code
