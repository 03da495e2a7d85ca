-- uses: document_lists
SELECT * EXCLUDE (raw_date)
FROM src_resource LEFT JOIN document_lists USING (uuid_rda)
