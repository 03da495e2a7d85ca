-- uses: resource_documents
SELECT uuid_rda, max(to_json(resource_documents)::VARCHAR) AS body
FROM resource_documents
GROUP BY uuid_rda
