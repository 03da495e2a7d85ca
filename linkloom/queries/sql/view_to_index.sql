-- uses: index_first_load
SELECT uuid_rda,
    CASE WHEN batch.body IS NULL THEN 'kept' WHEN earlier.body IS NULL THEN 'created' ELSE 'replaced' END AS action,
    coalesce(batch.body, earlier.body) AS body
FROM index_first_load AS batch FULL JOIN indexed_documents AS earlier USING (uuid_rda)
