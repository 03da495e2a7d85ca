-- uses: group_rows
SELECT 'resource' AS target, uuid_rda AS key FROM src_resource
UNION SELECT 'individual', uuid_individual FROM src_individual
UNION SELECT 'institutions', uuid_institution FROM src_institutions
UNION SELECT 'workflow', uuid_workflow FROM src_workflow
UNION SELECT 'rights', lod_pid FROM src_rights
UNION SELECT 'relation', uuid_relationtype FROM src_relation
UNION SELECT 'pathway', uuid_pathway FROM src_pathway
UNION SELECT 'group', uuid_group FROM group_rows
UNION SELECT 'orgtype', organisationtypeid FROM src_orgtype
UNION SELECT 'institution_roles', institutionroleid FROM src_institution_roles
