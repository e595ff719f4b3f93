-- Each arrival station with the verdict of its first listing.
WITH listings AS (
    SELECT * FROM airports
    QUALIFY airport_row = min(airport_row) OVER (PARTITION BY station_code)
)
SELECT scheduled_arrival_station_code, count(*) AS flight_count,
       airport_row IS NOT NULL AS listed,
       airport_row IS NOT NULL
           AND upper(trim(coalesce(iso_country_code, ''), E' \t\r\n')) NOT IN ('US', 'USA')
           AS is_international
FROM flights
LEFT JOIN listings ON station_code IS NOT DISTINCT FROM scheduled_arrival_station_code
GROUP BY ALL
