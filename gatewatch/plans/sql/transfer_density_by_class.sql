-- A Gaussian kernel density of the transfer-bag ratio at 100 points per delay class.
-- uses: feature_table
WITH grid AS (
    SELECT *, min_ratio + point_number * (max_ratio - min_ratio) / 99 AS grid_ratio
    FROM (SELECT is_high_delay, unnest(range(100))::INT AS point_number, count(*) AS flight_count,
                 avg(transfer_bag_ratio) AS mean_ratio, min(transfer_bag_ratio) AS min_ratio,
                 max(transfer_bag_ratio) AS max_ratio,
                 if(min_ratio < max_ratio,
                    stddev_samp(transfer_bag_ratio) * pow(count(*), -0.2), NULL) AS width
          FROM feature_table GROUP BY is_high_delay)
)
SELECT grid.* EXCLUDE width,
       avg(exp(-pow((grid_ratio - transfer_bag_ratio) / width, 2) / 2) / width / sqrt(2 * pi()))
           AS density
FROM grid JOIN feature_table USING (is_high_delay)
GROUP BY ALL
