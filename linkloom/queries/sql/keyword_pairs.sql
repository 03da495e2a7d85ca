-- uses: labelled_keywords
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS total
    FROM (SELECT DISTINCT uuid_resource, label FROM labelled_keywords WHERE uuid_resource <> '' AND label <> '')
)
SELECT a.label AS label_a, b.label AS label_b, count(*) AS together,
    count(*) * (SELECT count(DISTINCT uuid_resource) FROM links) / (a.total * b.total) AS lift
FROM links AS a JOIN links AS b ON a.uuid_resource = b.uuid_resource AND a.label < b.label
GROUP BY a.label, b.label, a.total, b.total
HAVING count(*) >= 3
