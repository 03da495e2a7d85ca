-- uses: source_tables
SELECT 'individual_resource' AS link_table, 'uuid_resource' AS column_name, 'resource' AS target, uuid_resource AS key
FROM src_individual_resource
UNION ALL SELECT 'individual_resource', 'uuid_individual', 'individual', uuid_individual
FROM src_individual_resource
UNION ALL SELECT 'subject_resource', 'uuid_resource', 'resource', uuid_resource
FROM src_subject_resource
UNION ALL SELECT 'resource_workflow', 'uuid_resource', 'resource', uuid_resource
FROM src_resource_workflow
UNION ALL SELECT 'resource_workflow', 'uuid_adoptionstate', 'workflow', uuid_adoptionstate
FROM src_resource_workflow
UNION ALL SELECT 'resource_rights', 'uuid_resource', 'resource', uuid_resource
FROM src_resource_rights
UNION ALL SELECT 'resource_rights', 'lod_pid', 'rights', lod_pid
FROM src_resource_rights
UNION ALL SELECT 'resource_relation', 'uuid_resource', 'resource', uuid_resource
FROM src_resource_relation
UNION ALL SELECT 'resource_relation', 'uuid_relationtype', 'relation', uuid_relationtype
FROM src_resource_relation
UNION ALL SELECT 'resource_pathway', 'uuid_resource', 'resource', uuid_resource
FROM src_resource_pathway
UNION ALL SELECT 'resource_pathway', 'uuid_pathway', 'pathway', uuid_pathway
FROM src_resource_pathway
UNION ALL SELECT 'group_resource', 'uuid_resource', 'resource', uuid_resource
FROM src_group_resource
UNION ALL SELECT 'group_resource', 'uuid_group', 'group', uuid_group
FROM src_group_resource
UNION ALL SELECT 'individual_institution', 'uuid_rda_member', 'individual', uuid_rda_member
FROM src_individual_institution
UNION ALL SELECT 'individual_institution', 'uuid_institution', 'institutions', uuid_institution
FROM src_individual_institution
UNION ALL SELECT 'individual_member', 'uuid_individual', 'individual', uuid_individual
FROM src_individual_member
UNION ALL SELECT 'individual_groupall', 'uuid_individual', 'individual', uuid_individual
FROM src_individual_groupall
UNION ALL SELECT 'individual_group', 'uuid_individual', 'individual', uuid_individual
FROM src_individual_group
UNION ALL SELECT 'institution_country', 'uuid_institution', 'institutions', uuid_institution
FROM src_institution_country
UNION ALL SELECT 'institution_organisationtype', 'uuid_institution', 'institutions', uuid_institution
FROM src_institution_organisationtype
UNION ALL SELECT 'institution_organisationtype', 'uuid_orgtype', 'orgtype', uuid_orgtype
FROM src_institution_organisationtype
UNION ALL SELECT 'institution_institutionrole', 'uuid_institution', 'institutions', uuid_institution
FROM src_institution_institutionrole
UNION ALL SELECT 'institution_institutionrole', 'institutionroleid', 'institution_roles', institutionroleid
FROM src_institution_institutionrole
