-- How full flights are, and how that correlates with delay.
-- uses: feature_table
SELECT count(*) AS flight_count, avg(load_factor) AS load_mean,
       quantile_cont(load_factor, 0.5) AS load_median,
       quantile_cont(load_factor, 0.95) AS load_p95,
       nullif(corr(load_factor, dep_delay_min), 'nan') AS corr_delay,
       nullif(corr(load_factor, is_high_delay::INT), 'nan') AS corr_high_delay
FROM feature_table
