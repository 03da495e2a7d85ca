-- uses: contributor_institution_rows
SELECT uuid_resource AS uuid_rda,
    list({
        isType: organisationtype, basedIn: country, provides: institutionrole, institution: institution,
        uuid_institution: uuid_institution, parent_institution: parent_institution
    } ORDER BY organisationtype NULLS FIRST, country NULLS FIRST, institutionrole NULLS FIRST,
        institution NULLS FIRST, uuid_institution, parent_institution) AS institutions
FROM (SELECT DISTINCT * EXCLUDE (uuid_individual) FROM contributor_institution_rows)
GROUP BY uuid_resource
