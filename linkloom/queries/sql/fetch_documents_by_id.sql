SELECT uuid_rda, body IS NOT NULL AS found, body
FROM (SELECT DISTINCT coalesce(uuid_rda, '') AS uuid_rda FROM resource_updates)
LEFT JOIN indexed_documents USING (uuid_rda)
