-- uses: resource_documents
SELECT row_number() OVER (ORDER BY uuid_rda, title, dc_date, dc_type, dc_language, dc_description, pid)
    AS position, *
FROM resource_documents
QUALIFY position BETWEEN 41 AND 60
