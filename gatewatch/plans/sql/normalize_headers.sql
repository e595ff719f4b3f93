-- The standard name of every raw column.
-- uses: split_texts
SELECT file_id, column_position, raw_name,
       if(count(*) OVER namesakes = 1, name,
          name || '_' || (row_number() OVER (namesakes ORDER BY column_position) - 1))
           AS column_name
FROM (SELECT *, lower(trim(regexp_replace(regexp_replace(raw_name, '([A-Z])', '_\1', 'g'),
                                          '[^A-Za-z0-9]+', '_', 'g'), '_')) AS name
      FROM (SELECT file_id, generate_subscripts(fields, 1)::INT AS column_position,
                   coalesce(unnest(fields), '') AS raw_name
            FROM extract_files JOIN split_texts ON text = header_line))
WINDOW namesakes AS (PARTITION BY file_id, name)
