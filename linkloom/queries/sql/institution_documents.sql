-- uses: source_tables
SELECT *,
    (SELECT list_sort(list(DISTINCT country)) FROM src_institution_country AS link
        WHERE link.uuid_institution = unit.uuid_institution) AS countries,
    (SELECT list_sort(list(DISTINCT organisationtype))
        FROM src_institution_organisationtype AS link JOIN src_orgtype ON organisationtypeid = uuid_orgtype
        WHERE link.uuid_institution = unit.uuid_institution) AS organisation_types,
    (SELECT list_sort(list(DISTINCT institutionrole))
        FROM src_institution_institutionrole AS link JOIN src_institution_roles USING (institutionroleid)
        WHERE link.uuid_institution = unit.uuid_institution) AS institution_roles,
    (SELECT list_sort(list(DISTINCT struct_pack(uuid_individual, fullname)))
        FROM src_individual_institution AS link JOIN src_individual ON uuid_individual = uuid_rda_member
        WHERE link.uuid_institution = unit.uuid_institution) AS members,
    (SELECT count(DISTINCT uuid_rda)
        FROM src_individual_institution AS link
        JOIN src_individual_resource ON uuid_individual = uuid_rda_member
        JOIN src_resource ON uuid_rda = uuid_resource
        WHERE link.uuid_institution = unit.uuid_institution) AS resources
FROM src_institutions AS unit
