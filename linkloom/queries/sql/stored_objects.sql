SELECT uuid_rda, body::JSON AS document
FROM indexed_documents
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
