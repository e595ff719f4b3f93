-- Each file's accepted, rejected and empty lines.
-- uses: scan_extract_files
SELECT f.file_id, delivery, dataset, count(*) FILTER (accepted) AS accepted_lines,
       count(*) FILTER (NOT accepted) AS rejected_lines,
       count(*) FILTER (line_text = '') AS empty_lines
FROM extract_files f
LEFT JOIN extract_lines USING (file_id)
LEFT JOIN (SELECT line_id, accepted FROM scan_extract_files) USING (line_id)
GROUP BY ALL
