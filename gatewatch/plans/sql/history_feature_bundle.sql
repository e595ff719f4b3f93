-- Past flights as target, context, and calendar and clock features.
WITH trimmed AS (
    SELECT *, trim(dep_delay, E' \t\r\n') AS delay,
           regexp_extract(
               trim(fl_date, E' \t\r\n'),
               '^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})'
                   || '(?:[ T]([01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-]\d\d:\d\d)?)?$',
               ['day', 'hour']) AS part,
           try_strptime(part['day'], ['%Y-%m-%d', '%m/%d/%Y']) AS day,
           [regexp_extract(if(length(clock) BETWEEN 1 AND 3 AND ':' NOT IN clock,
                              lpad(clock, 4, '0'), clock),
                           '^(?:(\d+):|(\d\d))(\d+)$', ['hours', 'two_digits', 'minutes'])
            FOR clock IN [trim(crs_dep_time, E' \t\r\n'), trim(dep_time, E' \t\r\n')]] AS clocks
    FROM flight_history
)
SELECT if(regexp_full_match(delay, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(try_cast(delay AS DOUBLE)) AND try_cast(delay AS DOUBLE) >= 15, 1, 0)
           AS target,
       fl_date, flight_num, tail_num, carrier, origin, dest, route_miles, cancelled, received_at,
       (isodow(day) - 1)::INT AS day_of_week, month(day)::INT AS month,
       weekofyear(day)::INT AS weekofyear, if(isodow(day) > 5, 1, 0) AS is_weekend,
       if(day IS NULL, NULL, coalesce(try_cast(part['hour'] AS INT), 0)) AS hour_of_day,
       60 * try_cast(concat(clocks[1].hours, clocks[1].two_digits) AS BIGINT)
           + try_cast(clocks[1].minutes AS BIGINT) AS crs_dep_time_minutes,
       60 * try_cast(concat(clocks[2].hours, clocks[2].two_digits) AS BIGINT)
           + try_cast(clocks[2].minutes AS BIGINT) AS dep_time_minutes
FROM trimmed
