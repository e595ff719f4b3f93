-- The inputs that raise and lower each flight's calibrated log-odds most.
-- uses: scored_features, model_terms
WITH effects AS (
    SELECT flight_row, dep_date, risk_score, feature,
           avg(calib_slope * weight * (value - center) / scale) AS effect
    FROM (SELECT * REPLACE (is_international::INT AS is_international) FROM scored_features)
         UNPIVOT (value FOR feature IN (
             sched_turn_slack, transfer_bag_ratio, load_factor, ssr_rate, pct_children,
             pct_basic_econ, stroller_rate, dep_hour, is_international))
    JOIN model_terms USING (feature)
    GROUP BY ALL
)
SELECT flight_row, dep_date, risk_score,
       arg_max(feature, effect) FILTER (effect > 0) AS raising_feature,
       max(effect) FILTER (effect > 0) AS raising_effect,
       arg_min(feature, effect) FILTER (effect < 0) AS lowering_feature,
       min(effect) FILTER (effect < 0) AS lowering_effect
FROM effects GROUP BY ALL
