-- Travellers and the sums of their flags per delivery and flight key.
-- uses: extract_fields
SELECT delivery, company_id, flight_number, flight_day, count(*) AS total_pax,
       coalesce(sum(field['basic_economy_pax'].amount), 0) AS basic_economy_pax,
       coalesce(sum(field['is_child_count'].amount), 0) AS is_child_count,
       coalesce(sum(field['lap_child_count'].amount), 0) AS lap_child_count,
       coalesce(sum(field['stroller_users'].amount), 0) AS stroller_users
FROM extract_fields WHERE dataset = 'pnr_flight' AND flight_day IS NOT NULL GROUP BY ALL
