WITH RECURSIVE steps AS (
    SELECT DISTINCT english_name AS child, parent_institution AS parent
    FROM institutions
    WHERE english_name <> '' AND parent_institution <> ''
),
paths(institution, ancestor, passed) AS (
    SELECT child, parent, [parent] FROM steps
    UNION ALL
    SELECT institution, parent, list_append(passed, parent)
    FROM paths JOIN steps ON child = ancestor
    WHERE NOT list_contains(passed, parent)
)
SELECT institution, ancestor, min(len(passed))::INT AS hops, ancestor NOT IN (SELECT child FROM steps) AS is_top
FROM paths
GROUP BY institution, ancestor
