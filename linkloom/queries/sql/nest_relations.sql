-- uses: source_tables
SELECT uuid_resource AS uuid_rda,
    list_sort(list({
        uuid_relation: uuid_relation, uuid_relationtype: uuid_relationtype, relation: relation, lod_pid: lod_pid,
        relation_type: relation_type, shortdescription: shortdescription, description: description
    })) AS relations
FROM src_resource_relation JOIN src_relation USING (uuid_relationtype)
GROUP BY uuid_resource
