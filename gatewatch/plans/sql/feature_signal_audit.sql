-- The spread of every model input, and its correlation with late departure.
-- uses: feature_table
SELECT feature, count(*) AS flight_count, count(*) FILTER (value = 0) AS zero_rows,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       stddev_pop(value) AS std_value, count(DISTINCT value) < 2 AS is_constant,
       nullif(corr(value, is_high_delay::INT), 'nan') AS corr_high_delay
FROM (SELECT * REPLACE (is_international::INT AS is_international) FROM feature_table)
     UNPIVOT (value FOR feature IN (
         sched_turn_slack, transfer_bag_ratio, load_factor, ssr_rate, pct_children,
         pct_basic_econ, stroller_rate, dep_hour, is_international))
GROUP BY feature
