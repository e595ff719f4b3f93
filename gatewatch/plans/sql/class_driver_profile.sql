-- The means behind each class's risk, by hour of departure.
-- uses: feature_table, daily_risk_bands
SELECT daily_class, dep_hour, count(*) AS flight_count,
       count(*) / sum(count(*)) OVER (PARTITION BY dep_hour) AS hour_share,
       avg(sched_turn_slack) AS mean_slack, avg(transfer_bag_ratio) AS mean_transfer_ratio,
       avg(load_factor) AS mean_load_factor, avg(ssr_rate) AS mean_ssr_rate,
       avg(is_high_delay::INT) AS late_share
FROM feature_table JOIN daily_risk_bands USING (flight_row)
GROUP BY daily_class, dep_hour
