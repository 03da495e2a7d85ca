-- uses: source_tables
WITH texts AS (
    SELECT uuid_rda, 'title' AS field, title AS text FROM src_resource
    UNION SELECT uuid_rda, 'description', dc_description FROM src_resource
    UNION SELECT uuid_rda, 'keyword', keyword FROM src_subject_resource JOIN src_resource ON uuid_rda = uuid_resource
),
uses AS (
    SELECT *, sum(f) OVER (PARTITION BY uuid_rda) AS length, count(*) OVER (PARTITION BY word) AS holders,
        sum(f) OVER () AS all_words, (SELECT count(DISTINCT uuid_rda) FROM src_resource) AS documents
    FROM (
        SELECT uuid_rda, lower(run) AS word, count(*) AS f
        FROM (SELECT uuid_rda, unnest(regexp_extract_all(text, '[\pL\pN]+')) AS run FROM texts)
        GROUP BY ALL
    )
),
searched AS (
    SELECT DISTINCT search_text, lower(run) AS word
    FROM (
        SELECT title AS search_text, unnest(regexp_extract_all(title, '[\pL\pN]+')) AS run
        FROM (SELECT title FROM src_workinggroup UNION SELECT title FROM src_interestgroup)
    )
),
scored AS (
    SELECT search_text, uuid_rda, sum(
        ln(1 + (documents - holders + 0.5) / (holders + 0.5))
        * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / (all_words / documents)))
    ) AS score
    FROM searched JOIN uses USING (word)
    GROUP BY ALL
)
SELECT search_text,
    row_number() OVER (PARTITION BY search_text ORDER BY round(score, 6) DESC, uuid_rda)::INT AS hit_rank,
    uuid_rda, score
FROM scored
QUALIFY hit_rank <= 10
