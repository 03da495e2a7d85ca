-- uses: loaded_cells
SELECT table_name, folder,
    (SELECT list_sort(list(clean_name)) FROM clean_headers AS cell WHERE cell.file_id = file.file_id AND kept)
        AS column_names,
    coalesce(row_count, 0) AS row_count, coalesce(total_chars, 0)::BIGINT AS total_chars
FROM (
    SELECT file_id, folder, table_name
    FROM name_file_tables JOIN validate_folders USING (folder)
    WHERE used AND accepted AND folder IN ('previous', 'current')
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY folder = 'previous') = 1
) AS file
LEFT JOIN (
    SELECT folder, table_name, count(DISTINCT record_id) AS row_count, sum(length(value)) AS total_chars
    FROM loaded_cells
    GROUP BY ALL
) USING (folder, table_name)
