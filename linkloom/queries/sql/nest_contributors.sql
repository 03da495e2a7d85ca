-- uses: contributor_profiles
SELECT uuid_resource AS uuid_rda,
    list({
        uuid_individual: uuid_individual, fullname: fullname, country: country,
        isAssociatedWith: is_associated_with, isMemberOf: is_member_of, isCoChair: is_co_chair
    } ORDER BY uuid_individual, fullname, country) AS iscontributor
FROM src_individual_resource JOIN contributor_profiles USING (uuid_individual)
GROUP BY uuid_resource
