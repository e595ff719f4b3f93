-- Missing and blank values in every column of the five inputs, none of which is empty.
WITH cells AS (
    SELECT 'flights' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM flights)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'pnr_flight', * FROM (SELECT COLUMNS(*)::VARCHAR FROM pnr_flight)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'pnr_remarks', * FROM (SELECT COLUMNS(*)::VARCHAR FROM pnr_remarks)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'bag_records', * FROM (SELECT COLUMNS(*)::VARCHAR FROM bag_records)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'airports', * FROM (SELECT COLUMNS(*)::VARCHAR FROM airports)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT table_name, column_name, count(*) AS row_count,
       count(*) FILTER (cell IS NULL OR data_type = 'DOUBLE' AND cell LIKE '%nan') AS missing_rows,
       count(*) FILTER (trim(cell, E' \t\r\n') = '') AS blank_rows,
       (row_count - missing_rows - blank_rows) / row_count AS filled_share
FROM cells JOIN information_schema.columns USING (table_name, column_name)
GROUP BY table_name, column_name
