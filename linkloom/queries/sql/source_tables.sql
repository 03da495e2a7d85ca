-- The 25 source tables under the names that the delivered files use, with '' for null cells.
src_resource AS (
    SELECT coalesce(uuid_rda, '') AS uuid_rda, coalesce(title, '') AS title, coalesce(dc_date, '') AS raw_date,
        CASE WHEN regexp_full_match(raw_date, '[0-9]{5}')
            THEN (DATE '1899-12-31' + TRY_CAST(raw_date AS INT) - (raw_date > '00059')::INT)::VARCHAR
            ELSE raw_date END AS dc_date,
        coalesce(dc_type, '') AS dc_type, coalesce(dc_language, '') AS dc_language,
        coalesce(dc_description, '') AS dc_description, coalesce(pid, '') AS pid
    FROM resources
),
src_individual AS (
    SELECT coalesce(uuid_individual, '') AS uuid_individual, coalesce(fullname, '') AS fullname,
        coalesce(country, '') AS country
    FROM individual
),
src_institutions AS (
    SELECT coalesce(uuid_institution, '') AS uuid_institution, coalesce(english_name, '') AS english_name,
        coalesce(parent_institution, '') AS parent_institution
    FROM institutions
),
src_workflow AS (
    SELECT coalesce(uuid_workflow, '') AS uuid_workflow, coalesce(workflowstate, '') AS workflowstate,
        coalesce(description, '') AS description
    FROM vocabularies WHERE source_table = 'workflow'
),
src_rights AS (
    SELECT coalesce(lod_pid, '') AS lod_pid, coalesce(description, '') AS description,
        coalesce(rights_type, '') AS type
    FROM vocabularies WHERE source_table = 'rights'
),
src_relation AS (
    SELECT coalesce(uuid_relation, '') AS uuid_relation,
        coalesce(uuid_relationtype, '') AS uuid_relationtype, coalesce(relation, '') AS relation,
        coalesce(relation_type, '') AS relation_type, coalesce(shortdescription, '') AS shortdescription,
        coalesce(description, '') AS description
    FROM vocabularies WHERE source_table = 'relation'
),
src_pathway AS (
    SELECT coalesce(uuid_pathway, '') AS uuid_pathway, coalesce(pathway, '') AS pathway,
        coalesce(description, '') AS description, coalesce(pathway_source, '') AS source
    FROM vocabularies WHERE source_table = 'pathway'
),
src_orgtype AS (
    SELECT coalesce(organisationtypeid, '') AS organisationtypeid,
        coalesce(organisationtype, '') AS organisationtype
    FROM vocabularies WHERE source_table = 'orgtype'
),
src_institution_roles AS (
    SELECT coalesce(institutionroleid, '') AS institutionroleid,
        coalesce(institutionrole, '') AS institutionrole
    FROM vocabularies WHERE source_table = 'institution_roles'
),
src_workinggroup AS (
    SELECT coalesce(uuid_workinggroup, '') AS uuid_workinggroup, coalesce(title, '') AS title,
        coalesce(description, '') AS description, coalesce(domains, '') AS domains, coalesce(url, '') AS url
    FROM vocabularies WHERE source_table = 'workinggroup'
),
src_interestgroup AS (
    SELECT coalesce(uuid_interestgroup, '') AS uuid_interestgroup, coalesce(title, '') AS title,
        coalesce(description, '') AS description, coalesce(domains, '') AS domains, coalesce(url, '') AS url
    FROM vocabularies WHERE source_table = 'interestgroup'
),
src_individual_resource AS (
    SELECT coalesce(uuid_resource, '') AS uuid_resource, coalesce(uuid_individual, '') AS uuid_individual
    FROM individual_resource
),
src_subject_resource AS (
    SELECT coalesce(uuid_resource, '') AS uuid_resource, coalesce(keyword, '') AS keyword
    FROM subject_resource
),
src_resource_workflow AS (
    SELECT coalesce(uuid_resource, '') AS uuid_resource,
        coalesce(uuid_adoptionstate, '') AS uuid_adoptionstate
    FROM resource_links WHERE source_table = 'resource_workflow'
),
src_resource_rights AS (
    SELECT coalesce(uuid_resource, '') AS uuid_resource, coalesce(lod_pid, '') AS lod_pid,
        coalesce(status, '') AS status, coalesce(lasttouch, '') AS lasttouch
    FROM resource_links WHERE source_table = 'resource_rights'
),
src_resource_relation AS (
    SELECT coalesce(uuid_resource, '') AS uuid_resource,
        coalesce(uuid_relationtype, '') AS uuid_relationtype, coalesce(lod_pid, '') AS lod_pid
    FROM resource_links WHERE source_table = 'resource_relation'
),
src_resource_pathway AS (
    SELECT coalesce(uuid_resource, '') AS uuid_resource, coalesce(uuid_pathway, '') AS uuid_pathway
    FROM resource_links WHERE source_table = 'resource_pathway'
),
src_group_resource AS (
    SELECT coalesce(uuid_resource, '') AS uuid_resource, coalesce(uuid_group, '') AS uuid_group
    FROM resource_links WHERE source_table = 'group_resource'
),
src_individual_institution AS (
    SELECT coalesce(uuid_rda_member, '') AS uuid_rda_member,
        coalesce(uuid_institution, '') AS uuid_institution
    FROM affiliation_links WHERE source_table = 'individual_institution'
),
src_individual_member AS (
    SELECT coalesce(uuid_individual, '') AS uuid_individual, coalesce(institution, '') AS institution
    FROM affiliation_links WHERE source_table = 'individual_member'
),
src_individual_groupall AS (
    SELECT coalesce(uuid_individual, '') AS uuid_individual, coalesce(group_name, '') AS "group"
    FROM affiliation_links WHERE source_table = 'individual_groupall'
),
src_individual_group AS (
    SELECT coalesce(uuid_individual, '') AS uuid_individual, coalesce(group_title, '') AS group_title
    FROM affiliation_links WHERE source_table = 'individual_group'
),
src_institution_country AS (
    SELECT coalesce(uuid_institution, '') AS uuid_institution, coalesce(country, '') AS country
    FROM affiliation_links WHERE source_table = 'institution_country'
),
src_institution_organisationtype AS (
    SELECT coalesce(uuid_institution, '') AS uuid_institution, coalesce(uuid_orgtype, '') AS uuid_orgtype
    FROM affiliation_links WHERE source_table = 'institution_organisationtype'
),
src_institution_institutionrole AS (
    SELECT coalesce(uuid_institution, '') AS uuid_institution,
        coalesce(institutionroleid, '') AS institutionroleid
    FROM affiliation_links WHERE source_table = 'institution_institutionrole'
)
