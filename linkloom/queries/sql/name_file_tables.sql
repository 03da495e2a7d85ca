SELECT *, delimiter IS NOT NULL AND file_name = max(file_name) OVER (PARTITION BY folder, table_name) AS used
FROM (
    SELECT *,
        CASE WHEN delimiter IS NOT NULL THEN
            -- DuckDB's lower drops the dot of a capital İ. Unicode's rules keep it.
            lower(replace(
                translate(regexp_replace(file_name[:-5], '^[\s\v\pZ\x{85}\x{FEFF}]+', ''), '- ', '__'),
                'İ', 'i' || chr(775)
            ))
        END AS table_name
    FROM (
        SELECT file_id, folder, file_name,
            CASE WHEN file_name LIKE '_%.csv' THEN ','
                WHEN file_name LIKE '_%.tsv' THEN chr(9)
                WHEN file_name LIKE '_%.psv' THEN '|' END AS delimiter
        FROM export_files
    )
)
