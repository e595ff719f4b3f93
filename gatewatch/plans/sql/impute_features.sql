-- The model inputs of the warehouse feature table, with medians in their gaps.
-- uses: feature_table_sql
WITH inputs AS (
    SELECT flight_row, sched_turn_slack, transfer_bag_ratio, load_factor, ssr_rate, pct_children,
           pct_basic_econ, stroller_rate, dep_hour::DOUBLE AS dep_hour
    FROM feature_table_sql
),
filled AS (
    SELECT flight_row,
           coalesce(COLUMNS(* EXCLUDE flight_row), median(COLUMNS(* EXCLUDE flight_row)) OVER (), 0)
    FROM inputs
)
SELECT filled.*, coalesce(w.is_international, 0) AS is_international, w.is_high_delay AS target,
       (8 - list_count([w.sched_turn_slack, w.transfer_bag_ratio, w.load_factor, w.ssr_rate,
                        w.pct_children, w.pct_basic_econ, w.stroller_rate, w.dep_hour]))::INT
           AS imputed_values
FROM filled JOIN feature_table_sql w USING (flight_row)
