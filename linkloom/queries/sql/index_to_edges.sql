-- uses: stored_objects
WITH targets(relation, path) AS (
    VALUES ('workflows', '$.uuid_workflow'), ('rights', '$.lod_pid'), ('relations', '$.uuid_relation'),
        ('keywords', '$'), ('iscontributor', '$.uuid_individual'), ('institutions', '$.uuid_institution'),
        ('pathways', '$.uuid_pathway')
),
lists AS (
    SELECT *, json_extract(document -> relation, '$[*]') AS elements
    FROM stored_objects, targets
    WHERE json_type(document, relation) = 'ARRAY'
)
SELECT uuid_rda, relation, position, if(json_type(element, path) = 'VARCHAR', element ->> path, NULL) AS target
FROM (SELECT *, generate_subscripts(elements, 1)::INT AS position, unnest(elements) AS element FROM lists)
