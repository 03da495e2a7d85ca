-- uses: source_tables
SELECT *, lower(regexp_replace(translate(
    regexp_replace(keyword, '^[\s\v\pZ\x{85}\x{FEFF}]+|[\s\v\pZ\x{85}\x{FEFF}]+$', '', 'g'), '- ', '__'
), '[^a-zA-Z0-9_#]', '', 'g')) AS label
FROM src_subject_resource
