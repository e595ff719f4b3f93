-- Dated remarks per flight key; if none is dated, the back-filled counts.
-- uses: backfill_request_days
SELECT company_id, flight_number, flight_day, count(*) AS ssr_count
FROM pnr_remarks WHERE flight_day IS NOT NULL GROUP BY ALL
UNION ALL
SELECT * FROM backfill_request_days WHERE (SELECT count(flight_day) FROM pnr_remarks) = 0
