-- uses: split_lines
SELECT * FROM split_lines WHERE record_id IS NOT NULL
