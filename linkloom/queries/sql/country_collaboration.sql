-- uses: contributor_institution_rows
WITH countries AS (
    SELECT DISTINCT uuid_rda, country
    FROM contributor_institution_rows JOIN src_resource ON uuid_rda = uuid_resource
    WHERE country <> ''
)
SELECT country_a, country_b, count(*) AS resources, sum(1 / pairs) AS weight
FROM (
    SELECT a.country AS country_a, b.country AS country_b, count(*) OVER (PARTITION BY a.uuid_rda) AS pairs
    FROM countries AS a JOIN countries AS b ON a.uuid_rda = b.uuid_rda AND a.country < b.country
)
GROUP BY ALL
