-- The late departures among the top tenth, fifth, ... of each date's ranking.
-- uses: daily_ranks, feature_table
SELECT percent::INT AS top_percent, count(*) FILTER (watched) AS watched_flights,
       count(*) FILTER (watched AND is_high_delay) AS late_flights,
       late_flights / nullif(watched_flights, 0) AS late_share,
       late_flights / nullif(count(*) FILTER (is_high_delay), 0) AS captured_share
FROM (SELECT percent, is_high_delay, 100 * daily_rank <= percent * day_size AS watched
      FROM range(10, 101, 10) AS steps(percent)
      LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY dep_date) AS day_size
                 FROM daily_ranks JOIN feature_table USING (flight_row, dep_date)) ON true)
GROUP BY percent
