-- Each date's mean of every continuous input, in training deviations from the training mean.
-- uses: feature_table, model_terms
SELECT dep_date, count(*) AS flight_count, feature, avg(value) AS mean_value,
       avg((value - center) / scale) AS shift, abs(shift) > 0.5 AS drifted
FROM feature_table UNPIVOT (value FOR feature IN (
         sched_turn_slack, transfer_bag_ratio, load_factor, ssr_rate, pct_children,
         pct_basic_econ, stroller_rate, dep_hour))
JOIN (SELECT feature, avg(center) AS center, avg(scale) AS scale FROM model_terms GROUP BY ALL)
     USING (feature)
GROUP BY dep_date, feature
