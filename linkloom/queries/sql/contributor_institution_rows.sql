-- uses: source_tables
SELECT uuid_resource, uuid_individual, unit.uuid_institution, english_name AS institution, parent_institution,
    country, organisationtype, institutionrole
FROM src_individual_resource
LEFT JOIN src_individual_institution AS affiliation ON uuid_rda_member = uuid_individual
LEFT JOIN (
    FROM src_institutions
    LEFT JOIN src_institution_country USING (uuid_institution)
    LEFT JOIN src_institution_organisationtype USING (uuid_institution)
    LEFT JOIN src_orgtype ON organisationtypeid = uuid_orgtype
    LEFT JOIN src_institution_institutionrole USING (uuid_institution)
    LEFT JOIN src_institution_roles USING (institutionroleid)
) AS unit ON unit.uuid_institution = affiliation.uuid_institution
