-- uses: source_tables
SELECT uuid_resource AS uuid_rda,
    list_sort(list({
        uuid_pathway: uuid_pathway, pathway: pathway, description: description, source: source
    })) AS pathways
FROM src_resource_pathway JOIN src_pathway USING (uuid_pathway)
GROUP BY uuid_resource
