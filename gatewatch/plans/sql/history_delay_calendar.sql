-- The share of late departures for each value of five calendar features.
-- uses: history_feature_bundle
SELECT feature, feature_value, count(*) AS flight_count, sum(target)::BIGINT AS late_flights,
       avg(target) AS late_share
FROM (SELECT *, crs_dep_time_minutes // 60 AS planned_hour FROM history_feature_bundle)
     UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (
         month, weekofyear, day_of_week, is_weekend, planned_hour))
GROUP BY feature, feature_value
