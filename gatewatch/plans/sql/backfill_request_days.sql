-- Every remark, counted on each day on which its company and flight number have bookings.
SELECT d.*, count(*) AS ssr_count
FROM (SELECT DISTINCT company_id, flight_number, scheduled_departure_date_local AS flight_day
      FROM pnr_flight WHERE scheduled_departure_date_local IS NOT NULL) d
JOIN pnr_remarks r
  ON r.company_id IS NOT DISTINCT FROM d.company_id
 AND r.flight_number IS NOT DISTINCT FROM d.flight_number
GROUP BY ALL
