-- The feature table with each flight's mean calibrated probability under the saved model.
-- uses: feature_table
SELECT f.*, (
    SELECT avg(1 / (1 + exp(-(calib_offset + calib_slope * (
        intercept
        + weight_sched_turn_slack * (sched_turn_slack - center_sched_turn_slack)
            / if(scale_sched_turn_slack = 0, 1, scale_sched_turn_slack)
        + weight_transfer_bag_ratio * (transfer_bag_ratio - center_transfer_bag_ratio)
            / if(scale_transfer_bag_ratio = 0, 1, scale_transfer_bag_ratio)
        + weight_load_factor * (load_factor - center_load_factor)
            / if(scale_load_factor = 0, 1, scale_load_factor)
        + weight_ssr_rate * (ssr_rate - center_ssr_rate)
            / if(scale_ssr_rate = 0, 1, scale_ssr_rate)
        + weight_pct_children * (pct_children - center_pct_children)
            / if(scale_pct_children = 0, 1, scale_pct_children)
        + weight_pct_basic_econ * (pct_basic_econ - center_pct_basic_econ)
            / if(scale_pct_basic_econ = 0, 1, scale_pct_basic_econ)
        + weight_stroller_rate * (stroller_rate - center_stroller_rate)
            / if(scale_stroller_rate = 0, 1, scale_stroller_rate)
        + weight_dep_hour * (dep_hour - center_dep_hour)
            / if(scale_dep_hour = 0, 1, scale_dep_hour)
        + weight_is_international * is_international::INT
    )))) ORDER BY fold_id)
    FROM saved_model
) AS risk_score
FROM feature_table f
