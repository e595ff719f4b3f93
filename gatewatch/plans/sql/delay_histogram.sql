-- Delays in 40 equal bins, compared with the edges in exact whole numbers.
-- uses: prepare_flights
WITH delays AS (SELECT round(dep_delay_min * 6e7)::HUGEINT AS micros FROM prepare_flights),
bins AS (
    SELECT unnest(range(1, 41))::INT AS bin_number,
           min(micros) - if(min(micros) = max(micros), 30000000, 0) AS low,
           if(min(micros) = max(micros), 60000000, max(micros) - min(micros)) AS span
    FROM delays HAVING count(*) > 0
)
SELECT bin_number,
       (40 * low + (bin_number - 1) * span) / 2.4e9 AS lower_edge,
       (40 * low + bin_number * span) / 2.4e9 AS upper_edge,
       count(micros) AS flight_count
FROM bins
LEFT JOIN delays
  ON 40 * (micros - low) >= (bin_number - 1) * span
 AND 40 * (micros - low) < bin_number * span + (bin_number = 40)::INT
GROUP BY ALL
