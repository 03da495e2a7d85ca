-- uses: list_lengths
SELECT relation, count(*) AS documents, count(size) AS filled, coalesce(sum(size), 0)::BIGINT AS elements,
    coalesce(max(size), 0) AS longest
FROM list_lengths
GROUP BY relation
