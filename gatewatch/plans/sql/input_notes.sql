-- Missing files, and files that lack an expected column.
-- uses: delivered_files
WITH expectations(dataset, expected) AS (VALUES
    -- The columns that each dataset is expected to have.
    ('flights', ['scheduled_departure_datetime_local', 'actual_departure_datetime_local',
                 'scheduled_departure_station_code', 'scheduled_arrival_station_code',
                 'scheduled_ground_time_minutes', 'minimum_turn_minutes', 'total_seats']),
    ('pnr_flight', ['basic_economy_flag', 'basic_economy_pax', 'is_child', 'child_flag',
                    'lap_child', 'lap_child_flag', 'stroller_flag', 'stroller_indicator']),
    ('pnr_remarks', []),
    ('bag_records', ['bag_count', 'bags', 'transfer_bag_count', 'transfer_bags']),
    ('airports', ['station_code', 'iso_country_code', 'country_iso_code'])
)
SELECT delivery, dataset, if(file_id IS NULL, 'missing_file', 'missing_columns') AS finding,
       if(file_id IS NULL, NULL, array_to_string(lacking, ', ')) AS missing_columns,
       accepted_lines AS row_count
FROM (SELECT *, list_sort([name FOR name IN expected IF NOT list_contains(names, name)]) AS lacking
      FROM delivered_files JOIN expectations USING (dataset))
WHERE file_id IS NULL OR len(lacking) > 0
