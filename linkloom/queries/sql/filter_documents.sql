-- uses: resource_documents
SELECT uuid_rda, title, dc_date, keywords, rights
FROM resource_documents
WHERE list_contains(keywords, 'open data')
    AND len([r FOR r IN rights IF r.idOfType = 'open' AND r.status = 'confirmed']) > 0
    AND list_has_any([i.basedIn FOR i IN institutions], ['DE', 'GB', 'NL', 'US'])
    AND regexp_full_match(dc_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND dc_date BETWEEN '2014-01-01' AND '2023-12-31'
