-- uses: group_rows
WITH titled AS (SELECT kind, uuid_group, min(title) AS title FROM group_rows GROUP BY ALL),
works AS (
    SELECT DISTINCT uuid_group, uuid_resource FROM src_group_resource JOIN src_resource ON uuid_rda = uuid_resource
),
keyword_uses AS (
    SELECT uuid_group, keyword, count(DISTINCT uuid_resource) AS uses
    FROM works JOIN src_subject_resource USING (uuid_resource)
    WHERE keyword <> ''
    GROUP BY ALL
)
SELECT *,
    (SELECT count(*) FROM works WHERE works.uuid_group = titled.uuid_group) AS resources,
    (SELECT count(DISTINCT uuid_individual) FROM works JOIN src_individual_resource USING (uuid_resource)
        WHERE works.uuid_group = titled.uuid_group) AS contributors,
    (SELECT count(DISTINCT uuid_individual) FROM src_individual_groupall WHERE "group" = title) AS members,
    (SELECT count(DISTINCT uuid_individual) FROM src_individual_group WHERE group_title = title) AS chairs,
    (SELECT list(keyword ORDER BY uses DESC, keyword)[:5] FROM keyword_uses
        WHERE keyword_uses.uuid_group = titled.uuid_group) AS top_keywords
FROM titled
