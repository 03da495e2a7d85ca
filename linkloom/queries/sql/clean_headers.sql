-- uses: split_lines
SELECT *,
    row_number() OVER (PARTITION BY file_id, clean_name ORDER BY raw_name = clean_name, position DESC) = 1 AS kept
FROM (
    SELECT *, lower(regexp_replace(translate(
        regexp_replace(raw_name, '^[\s\v\pZ\x{85}\x{FEFF}]+|[\s\v\pZ\x{85}\x{FEFF}]+$', '', 'g'), '- ', '__'
    ), '[^a-zA-Z0-9_#]', '', 'g')) AS clean_name
    FROM (
        SELECT file_id, generate_subscripts(cells, 1)::INT AS position, unnest(cells) AS raw_name
        FROM split_lines
        WHERE record_id IS NULL
    )
)
