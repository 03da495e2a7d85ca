-- uses: stored_objects
WITH RECURSIVE visited(uuid_rda, keys, value) AS (
    SELECT uuid_rda, []::VARCHAR[], document FROM stored_objects
    UNION ALL
    SELECT uuid_rda, if(json_type(visited.value) = 'OBJECT', list_append(keys, child.key), keys), child.value
    FROM visited, json_each(visited.value) AS child
    WHERE json_type(visited.value) IN ('OBJECT', 'ARRAY')
),
kinds AS (
    SELECT array_to_string(keys, '.') AS field_path,
        CASE WHEN json_type(value) IN ('NULL', 'BOOLEAN') THEN lower(json_type(value))
            WHEN json_type(value) <> 'VARCHAR' THEN 'number'
            WHEN (value ->> '$') = '' THEN 'empty'
            WHEN regexp_full_match(value ->> '$', '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'date'
            ELSE 'text' END AS kind,
        count(*) AS occurrences, count(DISTINCT uuid_rda) AS documents
    FROM visited
    WHERE json_type(value) NOT IN ('OBJECT', 'ARRAY')
    GROUP BY ALL
)
SELECT *, count(*) FILTER (kind NOT IN ('null', 'empty')) OVER (PARTITION BY field_path) > 1 AS conflict
FROM kinds
