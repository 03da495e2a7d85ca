-- uses: index_first_load, list_lengths
SELECT row_number() OVER (ORDER BY strlen(body) DESC, uuid_rda)::INT AS size_rank, uuid_rda,
    strlen(body) AS body_bytes, elements, longest_relation
FROM index_first_load
JOIN (
    SELECT uuid_rda, coalesce(sum(size), 0)::BIGINT AS elements,
        first(relation ORDER BY size DESC, place) FILTER (size > 0) AS longest_relation
    FROM (SELECT DISTINCT * FROM list_lengths)
    GROUP BY uuid_rda
) USING (uuid_rda)
QUALIFY size_rank <= 100
