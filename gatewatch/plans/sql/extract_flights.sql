-- Every flight line with a scheduled time, typed.
-- uses: extract_fields
SELECT line_id, delivery, company_id, flight_number,
       field['scheduled_departure_station_code'].text AS scheduled_departure_station_code,
       field['scheduled_arrival_station_code'].text AS scheduled_arrival_station_code,
       planned.wall_clock::DATE AS dep_date, hour(planned.wall_clock)::INT AS dep_hour,
       (isodow(planned.wall_clock) - 1)::INT AS dow,
       coalesce(field['turn_sched'].amount, 0) AS turn_sched,
       coalesce(field['turn_min'].amount, 0) AS turn_min,
       turn_sched - turn_min AS sched_turn_slack,
       greatest(field['total_seats'].amount, 0) AS total_seats,
       coalesce(date_diff('second', planned.wall_clock - to_minutes(planned.utc_offset),
                                    actual.wall_clock - to_minutes(actual.utc_offset)),
                date_diff('second', planned.wall_clock, actual.wall_clock), 0) / 60
           AS dep_delay_min,
       dep_delay_min >= 15 AS is_high_delay
FROM (SELECT *, field['scheduled_time'] AS planned,
             field['actual_departure_datetime_local'] AS actual
      FROM extract_fields WHERE dataset = 'flights')
WHERE planned.wall_clock IS NOT NULL
