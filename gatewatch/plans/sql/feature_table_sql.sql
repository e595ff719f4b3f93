-- The warehouse form of the feature table.
WITH departures AS (
    SELECT flight_row, company_id, flight_number, scheduled_departure_date_local AS flight_day,
           scheduled_departure_station_code, scheduled_arrival_station_code,
           scheduled_departure_datetime_local, actual_departure_datetime_local,
           if(isfinite(scheduled_ground_time_minutes), scheduled_ground_time_minutes, NULL)
               AS turn_sched,
           if(isfinite(minimum_turn_minutes), minimum_turn_minutes, NULL) AS turn_min,
           ifnull(turn_sched, 0) - ifnull(turn_min, 0) AS sched_turn_slack,
           if(isfinite(total_seats), total_seats, NULL) AS total_seats
    FROM flights
),
travellers AS (
    SELECT company_id, flight_number, scheduled_departure_date_local AS flight_day,
           count(*) AS total_pax,
           count(*) FILTER (is_set[1]) AS basic_economy_pax,
           count(*) FILTER (is_set[2]) AS is_child_count,
           count(*) FILTER (is_set[3]) AS lap_child_count,
           count(*) FILTER (is_set[4]) AS stroller_users
    FROM (SELECT *, [flag IN ('1', 'Y', 'YES', 'TRUE') FOR flag IN [
                         ifnull(basic_economy_flag, basic_economy_pax),
                         ifnull(is_child, child_flag),
                         ifnull(lap_child, lap_child_flag),
                         ifnull(stroller_flag, stroller_indicator)]] AS is_set
          FROM pnr_flight)
    GROUP BY ALL
),
luggage AS (
    SELECT company_id, flight_number, scheduled_departure_date_local AS flight_day,
           sum([n FOR n IN [bag_count, bags, 0] IF isfinite(n)][1]) AS bags_total,
           sum([n FOR n IN [transfer_bag_count, transfer_bags, 0] IF isfinite(n)][1])
               AS bags_transfer
    FROM bag_records GROUP BY ALL
),
requests AS (
    SELECT company_id, flight_number, flight_day, count(*) AS ssr_count
    FROM pnr_remarks GROUP BY ALL
)
SELECT departures.*, total_pax, basic_economy_pax, is_child_count, lap_child_count, stroller_users,
       if(total_seats != 0, ifnull(total_pax, 0) / total_seats, NULL) AS load_factor,
       basic_economy_pax / total_pax AS pct_basic_econ,
       is_child_count / total_pax AS pct_children,
       stroller_users / total_pax AS stroller_rate,
       bags_total, bags_transfer,
       if(bags_total != 0, bags_transfer / bags_total, NULL) AS transfer_bag_ratio,
       ssr_count, ifnull(ssr_count, 0) / total_pax AS ssr_rate,
       (SELECT (upper(coalesce(iso_country_code, country_iso_code, 'US')) != 'US')::INT
        FROM airports WHERE station_code = scheduled_arrival_station_code
        ORDER BY airport_row LIMIT 1) AS is_international,
       hour(scheduled_departure_datetime_local)::INT AS dep_hour,
       date_diff('microsecond', scheduled_departure_datetime_local,
                 actual_departure_datetime_local) / 6e7 AS dep_delay_min,
       if(dep_delay_min >= 15, 1, 0) AS is_high_delay
FROM departures
LEFT JOIN travellers USING (company_id, flight_number, flight_day)
LEFT JOIN luggage USING (company_id, flight_number, flight_day)
LEFT JOIN requests USING (company_id, flight_number, flight_day)
