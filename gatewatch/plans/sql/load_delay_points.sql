-- Each distinct pair of load factor and delay.
-- uses: feature_table
SELECT load_factor, dep_delay_min, count(*) AS flight_count FROM feature_table GROUP BY ALL
