-- Travellers and the sums of their flags per flight key.
-- uses: indicator_spellings
WITH amounts AS (SELECT DISTINCT raw_value, amount FROM indicator_spellings)
SELECT company_id, flight_number, scheduled_departure_date_local AS flight_day,
       count(*) AS total_pax,
       sum(coalesce(basic.amount, 0)) AS basic_economy_pax,
       sum(coalesce(child.amount, 0)) AS is_child_count,
       sum(coalesce(lap.amount, 0)) AS lap_child_count,
       sum(coalesce(stroller.amount, 0)) AS stroller_users
FROM pnr_flight p
LEFT JOIN amounts basic ON basic.raw_value = p.basic_economy_pax
LEFT JOIN amounts child ON child.raw_value = p.is_child
LEFT JOIN amounts lap ON lap.raw_value = p.lap_child
LEFT JOIN amounts stroller ON stroller.raw_value = p.stroller_flag
WHERE scheduled_departure_date_local IS NOT NULL
GROUP BY ALL
