-- uses: source_tables
WITH reach(node_table, node_key, uuid_resource) AS (
    SELECT 'individual', uuid_individual, uuid_resource
    FROM src_individual LEFT JOIN src_individual_resource USING (uuid_individual)
    UNION ALL
    SELECT 'institutions', uuid_institution, uuid_resource
    FROM src_institutions
    LEFT JOIN src_individual_institution USING (uuid_institution)
    LEFT JOIN src_individual_resource ON uuid_individual = uuid_rda_member
    UNION ALL
    SELECT 'workflow', uuid_workflow, uuid_resource
    FROM src_workflow LEFT JOIN src_resource_workflow ON uuid_adoptionstate = uuid_workflow
    UNION ALL
    SELECT 'rights', lod_pid, uuid_resource FROM src_rights LEFT JOIN src_resource_rights USING (lod_pid)
    UNION ALL
    SELECT 'relation', uuid_relation, uuid_resource
    FROM src_relation LEFT JOIN src_resource_relation USING (uuid_relationtype)
    UNION ALL
    SELECT 'pathway', uuid_pathway, uuid_resource
    FROM src_pathway LEFT JOIN src_resource_pathway USING (uuid_pathway)
    UNION ALL
    SELECT 'workinggroup', uuid_workinggroup, uuid_resource
    FROM src_workinggroup LEFT JOIN src_group_resource ON uuid_group = uuid_workinggroup
    UNION ALL
    SELECT 'interestgroup', uuid_interestgroup, uuid_resource
    FROM src_interestgroup LEFT JOIN src_group_resource ON uuid_group = uuid_interestgroup
)
SELECT node_table, node_key, count(DISTINCT uuid_rda) AS documents
FROM reach LEFT JOIN src_resource ON uuid_rda = uuid_resource
GROUP BY ALL
