-- Flights and tight turns per date.
-- uses: prepare_flights
SELECT dep_date, count(*) AS flight_count, count(*) FILTER (turn_sched <= turn_min) AS tight_turns
FROM prepare_flights GROUP BY ALL
