SELECT DISTINCT uuid_resource, uuid_individual
FROM individual_resource
WHERE uuid_resource <> '' AND uuid_individual <> ''
