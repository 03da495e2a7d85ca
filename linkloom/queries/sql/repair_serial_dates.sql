-- uses: source_tables
SELECT uuid_rda, raw_date, dc_date, raw_date <> dc_date AS repaired
FROM src_resource
