-- uses: source_tables
SELECT uuid_individual, fullname, country,
    (
        SELECT list_sort(list(DISTINCT english_name))
        FROM src_individual_institution JOIN src_institutions USING (uuid_institution)
        WHERE uuid_rda_member = person.uuid_individual
    ) AS is_associated_with,
    nullif(list_concat(
        (SELECT list_sort(list(DISTINCT institution)) FROM src_individual_member AS link
            WHERE link.uuid_individual = person.uuid_individual),
        (SELECT list_sort(list(DISTINCT "group")) FROM src_individual_groupall AS link
            WHERE link.uuid_individual = person.uuid_individual)
    ), []) AS is_member_of,
    (SELECT list_sort(list(DISTINCT group_title)) FROM src_individual_group AS link
        WHERE link.uuid_individual = person.uuid_individual) AS is_co_chair
FROM src_individual AS person
