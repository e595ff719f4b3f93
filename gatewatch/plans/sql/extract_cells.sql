-- Every field of every accepted line, read as a number and as a time.
-- uses: scan_extract_files
SELECT line_id, file_id, column_position, cell, lower(token) AS word,
       if(regexp_full_match(token, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(try_cast(token AS DOUBLE)), try_cast(token AS DOUBLE), NULL) AS number,
       try_strptime(part.day, ['%Y-%m-%d', '%m/%d/%Y'])::DATE
           + coalesce(try_cast(part.clock AS TIME), TIME '00:00:00') AS wall_clock,
       if(part.zone = 'Z', 0,
          try_cast(part.zone[1] || '1' AS INT)
              * (60 * try_cast(part.zone[2:3] AS INT) + try_cast(part.zone[5:6] AS INT)))
           AS utc_offset
FROM (SELECT *, trim(cell, E' \t\r\n') AS token,
             regexp_extract(
                 token,
                 '^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})'
                     || '(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)(Z|[+-]\d\d:\d\d)?)?$',
                 ['day', 'clock', 'zone']) AS part
      FROM (SELECT line_id, file_id, generate_subscripts(fields, 1) AS column_position,
                   unnest(fields) AS cell
            FROM scan_extract_files))
