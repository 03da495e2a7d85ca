-- uses: clean_headers
SELECT name_file_tables.*, count(position)::INT AS width, coalesce(bool_or(clean_name = ''), true) AS bad_header
FROM name_file_tables LEFT JOIN clean_headers USING (file_id)
GROUP BY ALL
