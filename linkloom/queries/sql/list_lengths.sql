-- uses: resource_documents
SELECT uuid_rda, unnest(range(9)) AS place,
    unnest([
        'workflows', 'rights', 'relations', 'keywords', 'iscontributor', 'institutions', 'pathways',
        'workinggroups', 'interestgroups'
    ]) AS relation,
    unnest([
        len(workflows), len(rights), len(relations), len(keywords), len(iscontributor), len(institutions),
        len(pathways), len(workinggroups), len(interestgroups)
    ]) AS size
FROM resource_documents
