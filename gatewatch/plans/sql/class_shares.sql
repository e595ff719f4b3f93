-- The size of each export class and its share of late flights.
-- uses: risk_bands, feature_table
SELECT daily_class, count(flight_row) AS flight_count,
       count(flight_row) / (SELECT greatest(count(*), 1) FROM risk_bands) AS class_share,
       avg(is_high_delay::INT) AS late_share
FROM unnest(['Difficult', 'Medium', 'Easy']) AS classes(daily_class)
LEFT JOIN (FROM risk_bands JOIN feature_table USING (flight_row)) USING (daily_class)
GROUP BY daily_class
