-- What loading makes of each delivery's five datasets.
-- uses: delivered_files, column_votes
WITH files AS (
    SELECT *, CASE WHEN count(file_id) FILTER (dataset = 'flights') OVER (PARTITION BY delivery) = 0
                   THEN 'refused' WHEN file_id IS NULL THEN 'missing' ELSE 'loaded' END AS status
    FROM delivered_files
),
columns AS (
    SELECT files.*, filled_rows, number_count, time_count,
           if(dataset = 'flights' AND column_name IN ('scheduled_departure_datetime_local',
                                                      'actual_departure_datetime_local'),
              'timestamp', inferred_type) AS kind
    FROM files LEFT JOIN column_votes v ON v.file_id = files.file_id AND status = 'loaded'
)
SELECT delivery, dataset, status,
       if(status = 'loaded', accepted_lines, 0) AS row_count,
       if(status = 'loaded', rejected_lines, 0) AS rejected_lines,
       (count(*) FILTER (kind = 'number'))::INT AS number_columns,
       (count(*) FILTER (kind = 'timestamp'))::INT AS timestamp_columns,
       (count(*) FILTER (kind = 'text'))::INT AS text_columns,
       sum(CASE kind WHEN 'number' THEN filled_rows - number_count
                     WHEN 'timestamp' THEN filled_rows - time_count
                     ELSE 0 END)::BIGINT AS nulled_values,
       if(status = 'loaded' AND dataset = 'flights',
          5 - len(list_intersect(names, [
              'company_id', 'flight_number', 'scheduled_departure_date_local',
              'scheduled_departure_station_code', 'scheduled_arrival_station_code'])),
          0)::INT AS added_key_columns
FROM columns GROUP BY ALL
