-- uses: loaded_cells
SELECT table_name, name AS column_name, count(*) AS row_count, count(*) FILTER (value = '') AS empty_cells,
    count(DISTINCT filled) AS distinct_values, max(length(value))::INT AS max_length,
    CASE WHEN count(filled) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(filled, '-?[0-9]{1,18}')) THEN 'integer'
        WHEN bool_and(regexp_full_match(filled, '-?[0-9]{1,18}(\.[0-9]+)?')) THEN 'decimal'
        WHEN count(*) FILTER (length(filled) = 10 AND TRY_CAST(filled AS DATE)::VARCHAR = filled) = count(filled)
            THEN 'date'
        ELSE 'text' END AS suggested_type
FROM (SELECT *, nullif(value, '') AS filled FROM loaded_cells WHERE folder = 'current')
GROUP BY table_name, name
