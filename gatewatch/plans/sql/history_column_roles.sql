-- The role, fill and distinct values of every history feature.
-- uses: history_feature_bundle
SELECT column_name,
       CASE WHEN column_name IN ('tail_num', 'carrier', 'origin', 'dest') THEN 'categorical'
            WHEN column_name = 'received_at' THEN 'neither'
            ELSE 'numeric' END AS column_role,
       column_name IN ('flight_num', 'tail_num', 'carrier', 'origin', 'dest') AS is_context,
       count(cell) AS filled_rows, count(DISTINCT cell) AS distinct_values
FROM (SELECT COLUMNS(* EXCLUDE (target, fl_date, route_miles))::VARCHAR,
             (nullif(route_miles, 'nan') + 0)::VARCHAR AS route_miles
      FROM history_feature_bundle)
     UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
GROUP BY column_name
