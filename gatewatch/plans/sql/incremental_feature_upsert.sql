-- The stored feature table, with the time at which each flight's latest input landed.
-- uses: stream_feature_table
WITH landed AS (
    SELECT company_id, flight_number, flight_day, max(received_at) AS received_at
    FROM (SELECT company_id, flight_number, flight_day, received_at FROM pnr_remarks
          UNION ALL
          SELECT company_id, flight_number, scheduled_departure_date_local, received_at
          FROM pnr_flight
          UNION ALL
          SELECT company_id, flight_number, scheduled_departure_date_local, received_at
          FROM bag_records)
    GROUP BY ALL
)
SELECT f.*, greatest(own.received_at, l.received_at) AS last_received_at
FROM stream_feature_table f
JOIN flights own ON own.flight_row = f.flight_row
LEFT JOIN landed l
  ON l.flight_day = f.dep_date
 AND (l.company_id, l.flight_number) IS NOT DISTINCT FROM (f.company_id, f.flight_number)
