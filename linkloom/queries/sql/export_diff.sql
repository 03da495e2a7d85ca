-- uses: loaded_cells
WITH compared_files AS (
    SELECT file_id, table_name, count(*) OVER (PARTITION BY table_name) AS versions
    FROM name_file_tables JOIN validate_folders USING (folder)
    WHERE used AND accepted AND folder IN ('previous', 'current')
),
shared_columns AS (
    SELECT table_name, clean_name AS name, true AS is_shared
    FROM compared_files JOIN clean_headers USING (file_id)
    WHERE kept
    GROUP BY table_name, clean_name
    HAVING count(*) = max(versions)
),
compared_rows AS (
    SELECT folder, table_name,
        coalesce(list({name: name, value: value} ORDER BY name) FILTER (is_shared), []) AS cells
    FROM loaded_cells LEFT JOIN shared_columns USING (table_name, name)
    GROUP BY folder, table_name, record_id
)
SELECT table_name, cells,
    count(*) FILTER (folder = 'previous') AS copies_before, count(*) FILTER (folder = 'current') AS copies_after
FROM compared_rows
GROUP BY table_name, cells
HAVING copies_before <> copies_after
