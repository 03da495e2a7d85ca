-- uses: link_ends, node_keys
WITH unmatched AS (
    SELECT *, trim(regexp_replace(lower(key), '[ \t\r\n]+', ' ', 'g'), ' ') AS folded, count(*) AS links
    FROM link_ends ANTI JOIN node_keys USING (target, key)
    GROUP BY ALL
),
nodes AS (
    SELECT target, trim(regexp_replace(lower(key), '[ \t\r\n]+', ' ', 'g'), ' ') AS folded, min(key) AS node_key
    FROM node_keys
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT link_table, column_name, key AS missing_key, node_key, links
FROM unmatched JOIN nodes USING (target, folded)
WHERE folded <> ''
