-- Requests per delivery and flight key; a file without days takes them from its bookings.
-- uses: extract_fields, extract_passenger_mix
WITH remarks AS (
    SELECT delivery, company_id, flight_number, flight_day,
           count(flight_day) OVER (PARTITION BY delivery) AS dated_lines
    FROM extract_fields WHERE dataset = 'pnr_remarks'
)
SELECT delivery, company_id, flight_number, flight_day, count(*) AS ssr_count
FROM remarks WHERE flight_day IS NOT NULL GROUP BY ALL
UNION ALL
SELECT p.delivery, p.company_id, p.flight_number, p.flight_day, count(*)
FROM remarks r
JOIN extract_passenger_mix p
  ON p.delivery = r.delivery
 AND (p.company_id, p.flight_number) IS NOT DISTINCT FROM (r.company_id, r.flight_number)
WHERE dated_lines = 0
GROUP BY ALL
