-- uses: repaired_cells, validate_folders
SELECT record_id, folder, table_name, name, value
FROM repaired_cells JOIN validate_folders USING (folder)
WHERE used AND accepted
