-- uses: link_rows
SELECT link_table, sum(copies)::BIGINT AS row_count, count(*) AS distinct_links,
    count(*) FILTER (copies > 1) AS repeated_links, max(copies) AS most_copies
FROM (SELECT link_table, count(*) AS copies FROM link_rows GROUP BY link_table, cells)
GROUP BY link_table
