-- Missing values in every export column of every export.
SELECT export_name, column_name, count(*) AS row_count,
       count(*) FILTER (coalesce(cell, '') = '' OR data_type = 'DOUBLE' AND cell LIKE '%nan')
           AS missing_rows,
       missing_rows = 0 AS passed
FROM (SELECT COLUMNS(* EXCLUDE modified_at)::VARCHAR FROM score_exports)
     UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE export_name))
JOIN (FROM information_schema.columns WHERE table_name = 'score_exports') USING (column_name)
GROUP BY export_name, column_name
