-- Per accepted line, a map from each standard field to its value in all its readings.
-- uses: resolve_aliases, column_votes, extract_cells, scan_extract_files
WITH sources AS (
    SELECT file_id, field_name, source_column AS column_name FROM resolve_aliases
    UNION ALL
    SELECT file_id, column_name, column_name FROM column_votes
    WHERE column_name IN ('company_id', 'flight_number', 'scheduled_departure_station_code',
                          'scheduled_arrival_station_code', 'actual_departure_datetime_local')
),
by_line AS (
    SELECT line_id, map_from_entries(list((field_name, {
               'source': column_name,
               'text': cell,
               'whole': if(number = floor(number), try_cast(number AS BIGINT), NULL),
               'amount': coalesce(number, if(inferred_type != 'number'
                                             AND word IN ('y', 'yes', 'true', 't'), 1, 0)),
               'wall_clock': wall_clock,
               'utc_offset': utc_offset
           }))) AS field
    FROM sources
    JOIN column_votes USING (file_id, column_name)
    JOIN extract_cells USING (file_id, column_position)
    GROUP BY line_id
)
SELECT line_id, delivery, dataset, field['company_id'].text AS company_id,
       field['flight_number'].whole AS flight_number,
       field['flight_day'].wall_clock::DATE AS flight_day, field
FROM scan_extract_files JOIN extract_files USING (file_id) LEFT JOIN by_line USING (line_id)
WHERE accepted
