-- uses: record_outcomes
SELECT *,
    CASE WHEN name = 'dc_date' AND regexp_full_match(raw_value, '[0-9]{5}')
        THEN (DATE '1899-12-31' + TRY_CAST(raw_value AS INT) - (raw_value > '00059')::INT)::VARCHAR
        ELSE raw_value END AS value
FROM (
    SELECT record_id, file_id, folder, table_name, used, clean_name AS name, cells[position] AS raw_value
    FROM record_outcomes JOIN clean_headers USING (file_id)
    WHERE outcome = 'stored' AND kept
)
