-- uses: source_tables
SELECT position, ceil(position / 20)::BIGINT AS page, uuid_rda, title
FROM (
    SELECT row_number() OVER (ORDER BY uuid_rda, title, dc_date, dc_type, dc_language, dc_description, pid)
        AS position, *
    FROM src_resource
)
