-- Every raw column with its counts of filled, numeric and time fields, and the winning type.
-- uses: normalize_headers, extract_cells
SELECT file_id, h.column_position, column_name, count(line_id) AS row_count,
       count(cell) AS filled_rows, count(number) AS number_count, count(wall_clock) AS time_count,
       CASE WHEN number_count > 0 AND 5 * number_count >= 4 * row_count THEN 'number'
            WHEN time_count > 0 AND 5 * time_count >= 4 * row_count THEN 'timestamp'
            ELSE 'text' END AS inferred_type
FROM normalize_headers h LEFT JOIN extract_cells USING (file_id, column_position)
GROUP BY file_id, h.column_position, column_name
