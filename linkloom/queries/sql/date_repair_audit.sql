-- uses: repaired_cells
SELECT file_id,
    CASE WHEN raw_value = '' THEN 'empty'
        WHEN regexp_full_match(raw_value, '[0-9]{5}') THEN 'serial'
        WHEN regexp_full_match(raw_value, '[0-9]{4}') THEN 'year'
        WHEN length(raw_value) = 10 AND TRY_CAST(raw_value AS DATE)::VARCHAR = raw_value THEN 'iso'
        ELSE 'other' END AS form,
    count(*) AS records, min(value) AS least_value, max(value) AS greatest_value
FROM repaired_cells
WHERE name = 'dc_date'
GROUP BY ALL
