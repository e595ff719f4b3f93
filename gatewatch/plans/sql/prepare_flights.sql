-- Scheduled flights with calendar, turn slack and delay.
SELECT flight_row, company_id, flight_number,
       scheduled_departure_station_code, scheduled_arrival_station_code,
       scheduled_departure_datetime_local::DATE AS dep_date,
       hour(scheduled_departure_datetime_local)::INT AS dep_hour,
       (isodow(scheduled_departure_datetime_local) - 1)::INT AS dow,
       if(isfinite(scheduled_ground_time_minutes), scheduled_ground_time_minutes, 0) AS turn_sched,
       if(isfinite(minimum_turn_minutes), minimum_turn_minutes, 0) AS turn_min,
       turn_sched - turn_min AS sched_turn_slack,
       if(isfinite(total_seats) AND total_seats > 0, total_seats, 0) AS total_seats,
       coalesce(date_diff('microsecond', scheduled_departure_datetime_local,
                          actual_departure_datetime_local) / 6e7, 0) AS dep_delay_min,
       dep_delay_min >= 15 AS is_high_delay
FROM flights
WHERE scheduled_departure_datetime_local IS NOT NULL
