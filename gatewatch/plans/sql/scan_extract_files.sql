-- Every line of a known file that isn't empty, with its fields if it is accepted.
-- uses: split_texts
SELECT line_id, file_id, coalesce(len(line.fields) <= len(header.fields), false) AS accepted,
       if(accepted, list_resize(line.fields, len(header.fields)), NULL) AS fields
FROM extract_lines
JOIN extract_files USING (file_id)
JOIN split_texts line ON line.text = line_text
JOIN split_texts header ON header.text = header_line
WHERE line_text != ''
