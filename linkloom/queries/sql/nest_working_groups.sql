-- uses: source_tables
SELECT uuid_resource AS uuid_rda,
    list_sort(list({title: title, description: description, domain: domains, url: url})) AS workinggroups
FROM src_group_resource JOIN src_workinggroup ON uuid_workinggroup = uuid_group
GROUP BY uuid_resource
