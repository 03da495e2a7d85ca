-- uses: link_ends, node_keys
SELECT link_table, column_name, key AS missing_key, count(*) AS links
FROM link_ends ANTI JOIN node_keys USING (target, key)
GROUP BY ALL
