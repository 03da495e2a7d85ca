-- uses: source_tables, institution_ancestors
WITH families AS (
    SELECT ancestor AS institution, institution AS english_name FROM institution_ancestors
    UNION
    SELECT name, name FROM (SELECT unnest([english_name, parent_institution]) AS name FROM src_institutions)
    WHERE name <> ''
)
SELECT institution, count(DISTINCT uuid_institution) AS units, count(DISTINCT uuid_rda_member) AS people,
    count(DISTINCT uuid_rda) AS resources
FROM families
LEFT JOIN src_institutions USING (english_name)
LEFT JOIN src_individual_institution USING (uuid_institution)
LEFT JOIN src_individual_resource ON uuid_individual = uuid_rda_member
LEFT JOIN src_resource ON uuid_rda = uuid_resource
GROUP BY institution
