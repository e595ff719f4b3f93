-- The raw column that feeds each standard field of each file.
-- uses: column_votes
WITH accepted_names(datasets, field_name, names) AS (VALUES
    -- The accepted column names of each field, most preferred first.
    (['flights'], 'scheduled_time',
     ['scheduled_departure_datetime_local', 'scheduled_departure_date_local', 'flight_date']),
    (['flights'], 'turn_sched',
     ['scheduled_ground_time_minutes', 'scheduled_ground_minutes', 'scheduled_turn_time_minutes',
      'scheduled_turn_minutes']),
    (['flights'], 'turn_min',
     ['minimum_turn_minutes', 'minimum_turn_time_minutes', 'min_turn_minutes']),
    (['flights'], 'total_seats',
     ['total_seats', 'seats_total', 'seat_capacity', 'seat_count', 'available_seats',
      'seats_available', 'capacity']),
    (['pnr_flight', 'bag_records'], 'flight_day',
     ['flight_day', 'scheduled_departure_datetime_local', 'scheduled_departure_date_local',
      'dep_date', 'departure_date', 'flight_date']),
    (['pnr_flight'], 'basic_economy_pax',
     ['basic_economy_pax', 'basic_economy_flag', 'is_basic_economy', 'basic_economy_indicator']),
    (['pnr_flight'], 'is_child_count', ['is_child', 'child_flag', 'is_child_indicator']),
    (['pnr_flight'], 'lap_child_count', ['lap_child', 'lap_child_flag', 'lap_infant']),
    (['pnr_flight'], 'stroller_users',
     ['stroller_users', 'stroller_flag', 'stroller', 'stroller_indicator']),
    (['pnr_remarks'], 'flight_day', ['flight_day']),
    (['bag_records'], 'bags_total', ['bag_count', 'bags', 'bag_quantity', 'bag_total']),
    (['bag_records'], 'bags_transfer',
     ['bags_transfer', 'transfer_bag_count', 'transfer_bags', 'transfer_indicator', 'is_transfer',
      'is_transfer_bag']),
    (['airports'], 'station_code', ['station_code', 'airport_code', 'iata_code', 'iata', 'code']),
    (['airports'], 'country', ['iso_country_code', 'country_iso_code', 'country_code', 'country'])
)
SELECT file_id, field_name, arg_min(column_name, preference) AS source_column,
       coalesce(max(row_count), 0) AS row_count,
       coalesce(arg_min(filled_rows, preference), 0) AS filled_rows
FROM (SELECT *, if(field_name != 'flight_day' OR time_count > 0,
                   list_position(names, column_name), NULL) AS preference
      FROM extract_files
      JOIN accepted_names ON list_contains(datasets, dataset)
      LEFT JOIN column_votes USING (file_id))
GROUP BY file_id, field_name
