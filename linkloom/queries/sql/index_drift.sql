-- uses: source_tables, stored_objects
WITH live AS (
    SELECT uuid_rda, to_json(max(struct_pack(title, dc_date, dc_type, dc_language, dc_description, pid))) AS fields
    FROM src_resource
    GROUP BY uuid_rda
),
compared AS (
    SELECT uuid_rda, fields, body, [
        name FOR name IN json_keys(fields)
        IF json_type(document, name) IS DISTINCT FROM 'VARCHAR' OR (document ->> name) <> (fields ->> name)
    ] AS differing
    FROM indexed_documents LEFT JOIN stored_objects USING (uuid_rda) FULL JOIN live USING (uuid_rda)
)
SELECT uuid_rda,
    CASE WHEN body IS NULL THEN 'missing' WHEN fields IS NULL THEN 'leftover'
        WHEN len(differing) > 0 THEN 'outdated' ELSE 'current' END AS state,
    if(state = 'outdated', differing, NULL) AS changed_fields
FROM compared
