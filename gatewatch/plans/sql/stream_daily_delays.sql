-- Each airport's daily delay and tight-turn figures.
-- uses: prepare_flights
SELECT scheduled_departure_station_code, dep_date, count(*) AS flight_count,
       count(*) FILTER (is_high_delay) AS late_flights,
       count(*) FILTER (turn_sched <= turn_min) AS tight_turns,
       avg(dep_delay_min) AS avg_dep_delay_min
FROM prepare_flights GROUP BY ALL
