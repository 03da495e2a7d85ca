-- uses: group_rows
SELECT uuid_resource, uuid_group, coalesce(kind, 'unknown') AS kind, title
FROM src_group_resource LEFT JOIN group_rows USING (uuid_group)
