-- uses: source_tables
SELECT uuid_resource AS uuid_rda,
    list_sort(list({uuid_workflow: uuid_workflow, status: workflowstate, description: description})) AS workflows
FROM src_resource_workflow JOIN src_workflow ON uuid_adoptionstate = uuid_workflow
GROUP BY uuid_resource
