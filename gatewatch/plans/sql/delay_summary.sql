-- Headline figures on delay, turns and bags.
-- uses: feature_table
SELECT count(*) AS flight_count, avg(dep_delay_min) AS avg_dep_delay_min,
       avg(is_high_delay::INT) AS pct_high_delay,
       count(*) FILTER (turn_sched <= turn_min) AS tight_turns,
       avg(transfer_bag_ratio) AS avg_transfer_bag_ratio
FROM feature_table
