-- uses: source_tables
WITH years AS (
    SELECT uuid_rda AS uuid_resource, coalesce(
        min(dc_date[:4]) FILTER (regexp_full_match(dc_date, '[0-9]{4}(-[0-9]{2}-[0-9]{2})?')), 'unknown'
    ) AS publication_year
    FROM src_resource
    GROUP BY uuid_rda
)
SELECT uuid_pathway, publication_year, min(pathway) AS pathway, count(DISTINCT uuid_resource) AS resources,
    count(DISTINCT uuid_resource) / max(total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY publication_year) AS total FROM years)
JOIN src_resource_pathway USING (uuid_resource)
JOIN src_pathway USING (uuid_pathway)
GROUP BY uuid_pathway, publication_year
