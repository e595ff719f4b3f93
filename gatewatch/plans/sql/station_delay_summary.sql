-- The headline figures of every departure airport.
-- uses: feature_table
SELECT scheduled_departure_station_code, count(*) AS flight_count,
       avg(dep_delay_min) AS avg_dep_delay_min, avg(is_high_delay::INT) AS pct_high_delay,
       count(*) FILTER (turn_sched <= turn_min) AS tight_turns,
       avg(transfer_bag_ratio) AS avg_transfer_bag_ratio, avg(load_factor) AS load_mean,
       quantile_cont(load_factor, 0.5) AS load_median,
       quantile_cont(load_factor, 0.95) AS load_p95,
       nullif(corr(load_factor, dep_delay_min), 'nan') AS corr_delay,
       nullif(corr(load_factor, is_high_delay::INT), 'nan') AS corr_high_delay
FROM feature_table GROUP BY ALL
