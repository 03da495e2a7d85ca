-- uses: header_widths, read_delimited_records
SELECT *, CASE WHEN status <> 'ok' THEN status WHEN len(cells) < width THEN 'short' ELSE 'stored' END AS outcome
FROM read_delimited_records JOIN header_widths USING (file_id)
