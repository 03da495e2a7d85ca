-- uses: name_file_tables
-- Headers, which have no record_id, and records. A line is sound if its cells add up to all of it.
WITH lines AS (
    SELECT record_id, file_id, record_text AS line FROM export_records
    UNION ALL
    SELECT NULL, file_id, regexp_replace(header_text, '^\x{FEFF}', '') FROM export_files
),
matched AS (
    SELECT *, regexp_extract_all(
        line || delimiter, replace(' *(?:"(?:[^"]|"")*" *|[^ "D\r\n][^D\r\n]*)?[D]', 'D', delimiter)
    ) AS written
    FROM lines JOIN name_file_tables USING (file_id)
    WHERE delimiter IS NOT NULL
),
classified AS (
    SELECT *, [trim(cell[:-2], ' ') FOR cell IN written] AS unpadded,
        CASE WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN array_to_string(written, '') = line || delimiter THEN 'ok'
            ELSE 'broken' END AS status
    FROM matched
)
SELECT record_id, file_id, status,
    if(status = 'ok', [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell) FOR cell IN unpadded], NULL) AS cells
FROM classified
