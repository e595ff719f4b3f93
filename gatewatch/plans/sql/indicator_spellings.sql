-- Each spelling of each booking flag, and the amount that it counts as.
WITH spellings AS (
    SELECT column_name, raw_value, count(*) AS row_count,
           lower(trim(raw_value, E' \t\r\n')) AS token,
           if(regexp_full_match(token, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?'),
              try_cast(token AS DOUBLE), NULL) AS number
    FROM pnr_flight UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        basic_economy_flag, basic_economy_pax, is_child, child_flag,
        lap_child, lap_child_flag, stroller_flag, stroller_indicator))
    GROUP BY column_name, raw_value
)
SELECT column_name, raw_value, row_count,
       CASE WHEN isfinite(number) THEN number
            WHEN token IN ('y', 'yes', 'true', 't') THEN 1
            ELSE 0 END AS amount,
       CASE WHEN raw_value IS NULL THEN 'missing'
            WHEN isfinite(number) THEN 'number'
            WHEN token IN ('y', 'yes', 'true', 't', 'n', 'no', 'false', 'f') THEN 'word'
            ELSE 'junk' END AS read_as
FROM spellings
