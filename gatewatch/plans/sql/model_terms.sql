-- The saved model with one row per fold and input.
SELECT fold_id, calib_slope, regexp_replace(parameter, '^[a-z]+_', '') AS feature,
       max(value) FILTER (parameter LIKE 'weight%') AS weight,
       coalesce(max(value) FILTER (parameter LIKE 'center%'), 0) AS center,
       coalesce(max(value) FILTER (parameter LIKE 'scale%' AND value != 0), 1) AS scale
FROM saved_model UNPIVOT (value FOR parameter IN (COLUMNS('^(weight|center|scale)_')))
GROUP BY ALL
