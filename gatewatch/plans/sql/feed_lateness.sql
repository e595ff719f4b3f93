-- How many days after their flight's day the dated rows of each feed land.
SELECT table_name, greatest(received_at::DATE - flight_day, 0)::INT AS days_late,
       count(*) AS row_count,
       sum(count(*)) OVER (PARTITION BY table_name ORDER BY days_late)
           / sum(count(*)) OVER (PARTITION BY table_name) AS landed_share
FROM (SELECT 'pnr_remarks' AS table_name, flight_day, received_at FROM pnr_remarks
      UNION ALL
      SELECT 'flights', scheduled_departure_datetime_local::DATE, received_at FROM flights
      UNION ALL
      SELECT 'pnr_flight', scheduled_departure_date_local, received_at FROM pnr_flight
      UNION ALL
      SELECT 'bag_records', scheduled_departure_date_local, received_at FROM bag_records)
WHERE flight_day IS NOT NULL
GROUP BY table_name, days_late
