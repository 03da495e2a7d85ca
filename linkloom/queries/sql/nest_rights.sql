-- uses: source_tables
SELECT uuid_resource AS uuid_rda,
    list_sort(list({
        lod_pid: lod_pid, name: description, idOfType: type, status: status, lasttouch: lasttouch
    })) AS rights
FROM src_resource_rights JOIN src_rights USING (lod_pid)
GROUP BY uuid_resource
