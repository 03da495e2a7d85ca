-- uses: labelled_keywords
SELECT label, list_sort(list(DISTINCT keyword)) AS spellings, count(*) AS uses,
    count(DISTINCT uuid_resource) AS resources
FROM labelled_keywords
GROUP BY label
