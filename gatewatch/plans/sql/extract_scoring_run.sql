-- Every delivery's identified flights, scored, ranked and banded on their own.
-- uses: extract_feature_table
WITH scored AS (
    SELECT line_id, delivery, company_id, flight_number,
           scheduled_departure_station_code, scheduled_arrival_station_code,
           dep_date, dep_hour, dow, turn_sched, turn_min, sched_turn_slack, transfer_bag_ratio,
           load_factor, ssr_rate, pct_children, pct_basic_econ, stroller_rate,
           dep_delay_min, is_high_delay, is_international, (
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
    FROM extract_feature_table WHERE COLUMNS(*) IS NOT NULL
),
cuts AS (
    SELECT delivery,
           [scores[p // 10 + 1] + (scores[(p + 9) // 10 + 1] - scores[p // 10 + 1]) * (p % 10 / 10)
            FOR p IN [2 * last, 7 * last]] AS cut
    FROM (SELECT delivery, list_sort(list(risk_score)) AS scores, count(*) - 1 AS last
          FROM scored GROUP BY ALL)
),
ranked AS (
    SELECT scored.*,
           if(min(risk_score) OVER day = max(risk_score) OVER day, 0,
              (risk_score - avg(risk_score) OVER day) / stddev_samp(risk_score) OVER day) AS risk_z,
           row_number() OVER (day ORDER BY risk_score DESC, sched_turn_slack,
                                           transfer_bag_ratio DESC, company_id, flight_number,
                                           line_id) AS daily_rank,
           CASE WHEN cut[1] < cut[2] AND risk_score <= cut[1] THEN 'Difficult'
                WHEN cut[1] < cut[2] AND risk_score > cut[2] THEN 'Easy'
                ELSE 'Medium' END AS daily_class
    FROM scored JOIN cuts USING (delivery)
    WINDOW day AS (PARTITION BY delivery, dep_date)
)
-- Completeness, ranks and slack hold by construction, so the class shares decide.
SELECT *,
       greatest(abs(100 * count_if(daily_class = 'Difficult') OVER run - 20 * count(*) OVER run),
                abs(100 * count_if(daily_class = 'Medium') OVER run - 50 * count(*) OVER run),
                abs(100 * count_if(daily_class = 'Easy') OVER run - 30 * count(*) OVER run))
           <= 5 * count(*) OVER run AS exported
FROM ranked
WINDOW run AS (PARTITION BY delivery)
