-- uses: source_tables
SELECT uuid_rda, title, dc_date, uuid_individual, fullname, country
FROM src_individual_resource
JOIN src_individual USING (uuid_individual)
JOIN src_resource ON uuid_rda = uuid_resource
