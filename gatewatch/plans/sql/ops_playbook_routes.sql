-- Per route, the flights that need each kind of help.
-- uses: feature_table, daily_risk_bands
SELECT scheduled_departure_station_code, scheduled_arrival_station_code, count(*) AS flight_count,
       count(*) FILTER (daily_class = 'Difficult') AS difficult_flights,
       count(*) FILTER (sched_turn_slack < 15) AS short_turns,
       count(*) FILTER (transfer_bag_ratio > 0.4) AS heavy_transfers,
       count(*) FILTER (daily_class = 'Difficult' AND transfer_bag_ratio > 0.3)
           AS bag_runner_flights,
       count(*) FILTER (ssr_rate > 0.15) AS request_heavy_flights,
       avg(risk_score) AS mean_score
FROM feature_table JOIN daily_risk_bands USING (flight_row)
GROUP BY ALL
