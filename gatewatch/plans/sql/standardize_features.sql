-- The model inputs, centred and divided by their population standard deviation.
-- uses: feature_table
WITH inputs AS (
    SELECT flight_row, sched_turn_slack, transfer_bag_ratio, load_factor, ssr_rate, pct_children,
           pct_basic_econ, stroller_rate, dep_hour::DOUBLE AS dep_hour
    FROM feature_table
),
scaled AS (
    SELECT flight_row,
           coalesce((COLUMNS(* EXCLUDE flight_row) - avg(COLUMNS(* EXCLUDE flight_row)) OVER ())
                    / nullif(stddev_pop(COLUMNS(* EXCLUDE flight_row)) OVER (), 0), 0)
    FROM inputs
)
SELECT scaled.*, is_international::INT AS is_international, is_high_delay::INT AS target
FROM scaled JOIN feature_table USING (flight_row)
