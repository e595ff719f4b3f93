-- Each delivery's five datasets, sent or not, with the names and line counts of the sent ones.
-- uses: normalize_headers, scan_extract_files
SELECT delivery, dataset, file_id, coalesce(names, []) AS names,
       coalesce(accepted_lines, 0) AS accepted_lines, coalesce(rejected_lines, 0) AS rejected_lines
FROM (SELECT DISTINCT delivery,
             unnest(['flights', 'pnr_flight', 'pnr_remarks', 'bag_records', 'airports']) AS dataset
      FROM extract_files)
LEFT JOIN extract_files USING (delivery, dataset)
LEFT JOIN (SELECT file_id, list(column_name) AS names FROM normalize_headers GROUP BY ALL)
    USING (file_id)
LEFT JOIN (SELECT file_id, count(*) FILTER (accepted) AS accepted_lines,
                  count(*) FILTER (NOT accepted) AS rejected_lines
           FROM scan_extract_files GROUP BY ALL) USING (file_id)
