-- uses: source_tables
SELECT 'individual_resource' AS link_table, [*COLUMNS(*)] AS cells FROM src_individual_resource
UNION ALL SELECT 'subject_resource', [*COLUMNS(*)] FROM src_subject_resource
UNION ALL SELECT 'resource_workflow', [*COLUMNS(*)] FROM src_resource_workflow
UNION ALL SELECT 'resource_rights', [*COLUMNS(*)] FROM src_resource_rights
UNION ALL SELECT 'resource_relation', [*COLUMNS(*)] FROM src_resource_relation
UNION ALL SELECT 'resource_pathway', [*COLUMNS(*)] FROM src_resource_pathway
UNION ALL SELECT 'group_resource', [*COLUMNS(*)] FROM src_group_resource
UNION ALL SELECT 'individual_institution', [*COLUMNS(*)] FROM src_individual_institution
UNION ALL SELECT 'individual_member', [*COLUMNS(*)] FROM src_individual_member
UNION ALL SELECT 'individual_groupall', [*COLUMNS(*)] FROM src_individual_groupall
UNION ALL SELECT 'individual_group', [*COLUMNS(*)] FROM src_individual_group
UNION ALL SELECT 'institution_country', [*COLUMNS(*)] FROM src_institution_country
UNION ALL SELECT 'institution_organisationtype', [*COLUMNS(*)] FROM src_institution_organisationtype
UNION ALL SELECT 'institution_institutionrole', [*COLUMNS(*)] FROM src_institution_institutionrole
