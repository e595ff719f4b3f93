-- Flight keys held by several scheduled flights.
-- uses: feature_table
SELECT company_id, flight_number, dep_date AS flight_day, count(*) AS flight_count,
       min(flight_row) AS first_flight_row,
       count(DISTINCT [scheduled_departure_station_code, scheduled_arrival_station_code])
           AS route_count,
       max(total_pax) AS total_pax,
       max(total_pax) * (count(*) - 1) AS overcounted_pax
FROM feature_table GROUP BY ALL HAVING count(*) > 1
