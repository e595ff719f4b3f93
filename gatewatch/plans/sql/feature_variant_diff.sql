-- Per shared column, how many flights have the same value in both feature tables.
-- uses: feature_table, feature_table_sql
WITH model_form AS (
    UNPIVOT (SELECT flight_row, COLUMNS(* EXCLUDE (
                        flight_row, company_id, flight_number, scheduled_departure_station_code,
                        scheduled_arrival_station_code, dep_date, dow))::DOUBLE
             FROM feature_table)
    ON COLUMNS(* EXCLUDE flight_row) INTO NAME column_name VALUE model_value
),
warehouse_form AS (
    UNPIVOT (SELECT flight_row, COLUMNS(* EXCLUDE (
                        flight_row, company_id, scheduled_departure_station_code,
                        scheduled_arrival_station_code, flight_day,
                        scheduled_departure_datetime_local,
                        actual_departure_datetime_local))::DOUBLE
             FROM feature_table_sql)
    ON COLUMNS(* EXCLUDE flight_row) INTO NAME column_name VALUE warehouse_value
)
SELECT column_name, count(*) AS compared_rows,
       count(*) FILTER (warehouse_value IS NULL) AS null_rows,
       count(*) FILTER (abs(model_value - warehouse_value) > 1e-9) AS different_rows,
       count(*) FILTER (abs(model_value - warehouse_value) <= 1e-9) AS equal_rows
FROM model_form LEFT JOIN warehouse_form USING (flight_row, column_name)
GROUP BY ALL
