-- uses: source_tables
SELECT uuid_resource AS uuid_rda, list_sort(list(DISTINCT keyword)) AS keywords
FROM src_subject_resource
GROUP BY uuid_resource
