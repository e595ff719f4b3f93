-- The feature table without back-filled requests: a feed always drops undated remarks.
-- uses: feature_table
SELECT * REPLACE (
    if((SELECT count(flight_day) FROM pnr_remarks) = 0, 0, ssr_count) AS ssr_count,
    if((SELECT count(flight_day) FROM pnr_remarks) = 0, 0, ssr_rate) AS ssr_rate)
FROM feature_table
