-- uses: source_tables
WITH dated AS (
    SELECT uuid_rda, max({dc_date: dc_date, title: title})
        FILTER (regexp_full_match(dc_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS best
    FROM src_resource
    GROUP BY uuid_rda
),
works AS (
    SELECT DISTINCT uuid_individual, uuid_rda, best.dc_date, best.title
    FROM src_individual_resource JOIN dated ON uuid_rda = uuid_resource
)
SELECT uuid_individual, count(uuid_rda) AS works,
    (list(struct_pack(uuid_rda, dc_date, title) ORDER BY dc_date DESC, uuid_rda) FILTER (dc_date IS NOT NULL))[:10]
        AS newest
FROM (SELECT DISTINCT uuid_individual FROM src_individual) LEFT JOIN works USING (uuid_individual)
GROUP BY uuid_individual
