-- uses: source_tables
SELECT 'working' AS kind, uuid_workinggroup AS uuid_group, title FROM src_workinggroup
UNION ALL
SELECT 'interest', uuid_interestgroup, title FROM src_interestgroup
