-- Every distinct header and line, split into fields; null if its quotes are malformed.
SELECT text,
       if(regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+'),
          [nullif(if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece), '')
           FOR piece IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)],
          NULL) AS fields
FROM (SELECT header_line AS text FROM extract_files UNION SELECT line_text FROM extract_lines)
