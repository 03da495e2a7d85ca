-- uses: record_outcomes
SELECT record_id, table_name, outcome AS reason, width AS expected_cells, len(cells)::INT AS found_cells,
    record_text
FROM record_outcomes JOIN export_records USING (record_id)
WHERE folder = 'external' AND used AND NOT bad_header AND outcome IN ('broken', 'short')
