-- uses: clean_headers
WITH needs(table_name, columns) AS (
    VALUES
        ('resource', ['uuid_rda']),
        ('individual', ['uuid_individual', 'fullname', 'country']),
        ('institutions', ['uuid_institution', 'english_name', 'parent_institution']),
        ('workflow', ['uuid_workflow', 'workflowstate', 'description']),
        ('rights', ['lod_pid', 'description', 'type']),
        ('relation', ['uuid_relation', 'uuid_relationtype', 'relation', 'relation_type', 'shortdescription',
            'description']),
        ('pathway', ['uuid_pathway', 'pathway', 'description', 'source']),
        ('orgtype', ['organisationtypeid', 'organisationtype']),
        ('institution_roles', ['institutionroleid', 'institutionrole']),
        ('workinggroup', ['uuid_workinggroup', 'title', 'description', 'domains', 'url']),
        ('interestgroup', ['uuid_interestgroup', 'title', 'description', 'domains', 'url']),
        ('individual_resource', ['uuid_resource', 'uuid_individual']),
        ('subject_resource', ['uuid_resource', 'keyword']),
        ('resource_workflow', ['uuid_resource', 'uuid_adoptionstate']),
        ('resource_rights', ['uuid_resource', 'lod_pid', 'status', 'lasttouch']),
        ('resource_relation', ['uuid_resource', 'uuid_relationtype', 'lod_pid']),
        ('resource_pathway', ['uuid_resource', 'uuid_pathway']),
        ('group_resource', ['uuid_resource', 'uuid_group']),
        ('individual_institution', ['uuid_rda_member', 'uuid_institution']),
        ('individual_member', ['uuid_individual', 'institution']),
        ('individual_groupall', ['uuid_individual', 'group']),
        ('individual_group', ['uuid_individual', 'group_title']),
        ('institution_country', ['uuid_institution', 'country']),
        ('institution_organisationtype', ['uuid_institution', 'uuid_orgtype']),
        ('institution_institutionrole', ['uuid_institution', 'institutionroleid'])
),
present AS (
    SELECT folder, table_name, coalesce(list(clean_name) FILTER (kept), []) AS names
    FROM name_file_tables LEFT JOIN clean_headers USING (file_id)
    WHERE used
    GROUP BY ALL
)
SELECT folder, table_name, '' AS column_name, 'missing_table' AS problem
FROM (SELECT DISTINCT folder, table_name FROM export_files, needs) ANTI JOIN present USING (folder, table_name)
UNION ALL
SELECT folder, table_name, unnest([c FOR c IN columns IF NOT list_contains(names, c)]), 'missing_column'
FROM present JOIN needs USING (table_name)
UNION ALL
SELECT folder, table_name, unnest(list_intersect(names, [
    'workflows', 'rights', 'relations', 'keywords', 'iscontributor', 'institutions', 'pathways',
    'workinggroups', 'interestgroups'
])), 'name_clash'
FROM present
WHERE table_name = 'resource'
