-- uses: source_tables
SELECT node_table, cells[1] AS node_key, count(*) AS row_count, count(DISTINCT cells) AS versions
FROM (
    SELECT 'resources' AS node_table, [*COLUMNS(*)] AS cells FROM src_resource
    UNION ALL SELECT 'individual', [*COLUMNS(*)] FROM src_individual
    UNION ALL SELECT 'institutions', [*COLUMNS(*)] FROM src_institutions
    UNION ALL SELECT 'workflow', [*COLUMNS(*)] FROM src_workflow
    UNION ALL SELECT 'rights', [*COLUMNS(*)] FROM src_rights
    UNION ALL SELECT 'relation', [*COLUMNS(*)] FROM src_relation
    UNION ALL SELECT 'pathway', [*COLUMNS(*)] FROM src_pathway
    UNION ALL SELECT 'orgtype', [*COLUMNS(*)] FROM src_orgtype
    UNION ALL SELECT 'institution_roles', [*COLUMNS(*)] FROM src_institution_roles
    UNION ALL SELECT 'workinggroup', [*COLUMNS(*)] FROM src_workinggroup
    UNION ALL SELECT 'interestgroup', [*COLUMNS(*)] FROM src_interestgroup
)
GROUP BY ALL
HAVING count(*) > 1
