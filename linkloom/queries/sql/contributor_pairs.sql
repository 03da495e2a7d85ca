-- uses: keyed_contributions
WITH links AS (SELECT *, count(*) OVER (PARTITION BY uuid_individual) AS total FROM keyed_contributions)
SELECT a.uuid_individual AS individual_a, b.uuid_individual AS individual_b, count(*) AS together,
    count(*) / (a.total + b.total - count(*)) AS overlap
FROM links AS a JOIN links AS b ON a.uuid_resource = b.uuid_resource AND a.uuid_individual < b.uuid_individual
GROUP BY a.uuid_individual, b.uuid_individual, a.total, b.total
HAVING count(*) >= 2
