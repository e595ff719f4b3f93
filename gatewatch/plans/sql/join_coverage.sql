-- Per side table, the rows that reach no flight and the flights that no row reaches.
-- uses: prepare_flights
WITH scheduled AS (SELECT (company_id, flight_number, dep_date) AS key FROM prepare_flights),
side AS (
    SELECT *, (company_id, flight_number, flight_day) AS key
    FROM (SELECT 'pnr_remarks' AS source, company_id, flight_number, flight_day FROM pnr_remarks
          UNION ALL
          SELECT 'pnr_flight', company_id, flight_number, scheduled_departure_date_local
          FROM pnr_flight
          UNION ALL
          SELECT 'bag_records', company_id, flight_number, scheduled_departure_date_local
          FROM bag_records)
),
marked AS (
    SELECT *, EXISTS (FROM scheduled WHERE scheduled.key IS NOT DISTINCT FROM side.key) AS reaches
    FROM side
)
SELECT table_name, count(source) AS row_count,
       count(source) FILTER (flight_day IS NULL) AS undated_rows,
       count(source) FILTER (reaches) AS matched_rows,
       count(flight_day) FILTER (NOT reaches) AS unmatched_rows,
       count(DISTINCT key) FILTER (flight_day IS NOT NULL AND NOT reaches) AS unmatched_keys,
       (SELECT count(*) FROM scheduled
        WHERE NOT EXISTS (FROM side WHERE side.source = table_name
                                      AND side.key IS NOT DISTINCT FROM scheduled.key))
           AS flights_without
FROM unnest(['pnr_flight', 'pnr_remarks', 'bag_records']) AS t(table_name)
LEFT JOIN marked ON source = table_name
GROUP BY table_name
