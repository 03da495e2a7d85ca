SELECT documents, pages, (documents - 20 * greatest(pages - 1, 0))::INT AS last_page_size
FROM (SELECT count(*) AS documents, ceil(count(*) / 20)::BIGINT AS pages FROM resources)
