-- uses: resource_documents
SELECT facet, facet_value, count(DISTINCT uuid_rda) AS documents
FROM (
    SELECT uuid_rda, entry.key AS facet, unnest(entry.value) AS facet_value
    FROM (
        SELECT uuid_rda, unnest(map_entries(MAP {
            'type': [dc_type],
            'keyword': keywords,
            'status': [w.status FOR w IN workflows],
            'licence': [r.name FOR r IN rights],
            'pathway': [p.pathway FOR p IN pathways],
            'institution': [i.institution FOR i IN institutions],
            'country': [i.basedIn FOR i IN institutions],
            'working_group': [g.title FOR g IN workinggroups],
            'interest_group': [g.title FOR g IN interestgroups]
        })) AS entry
        FROM resource_documents
    )
)
WHERE facet_value <> ''
GROUP BY ALL
