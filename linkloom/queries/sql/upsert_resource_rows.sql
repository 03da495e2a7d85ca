-- uses: source_tables, newest_updates
SELECT * EXCLUDE (raw_date) FROM src_resource ANTI JOIN newest_updates USING (uuid_rda)
UNION ALL BY NAME
SELECT * FROM newest_updates
