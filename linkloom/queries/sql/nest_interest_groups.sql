-- uses: source_tables
SELECT uuid_resource AS uuid_rda,
    list_sort(list({title: title, description: description, domain: domains, url: url})) AS interestgroups
FROM src_group_resource JOIN src_interestgroup ON uuid_interestgroup = uuid_group
GROUP BY uuid_resource
