-- uses: source_tables
SELECT uuid_individual, institution,
    coalesce(list_sort(list(DISTINCT unit.uuid_institution) FILTER (unit.uuid_institution IS NOT NULL)), [])
        AS candidates,
    count(uuid_rda_member) > 0 AS linked
FROM src_individual_member
LEFT JOIN src_institutions AS unit
    ON nullif(trim(regexp_replace(lower(english_name), '[ \t\r\n]+', ' ', 'g'), ' '), '')
        = trim(regexp_replace(lower(institution), '[ \t\r\n]+', ' ', 'g'), ' ')
LEFT JOIN src_individual_institution AS link
    ON uuid_rda_member = uuid_individual AND link.uuid_institution = unit.uuid_institution
GROUP BY uuid_individual, institution
