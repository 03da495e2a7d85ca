-- uses: record_outcomes
SELECT *, bad_extensions + bad_headers + bad_records = 0 AS accepted
FROM (
    SELECT folder, count(*) AS files,
        count(*) FILTER (delimiter IS NULL) AS bad_extensions,
        count(*) FILTER (used AND bad_header) AS bad_headers,
        coalesce(sum(damaged) FILTER (used AND NOT bad_header), 0)::BIGINT AS bad_records
    FROM header_widths
    LEFT JOIN (
        SELECT file_id, count(*) AS damaged FROM record_outcomes WHERE outcome IN ('broken', 'short') GROUP BY ALL
    ) USING (file_id)
    GROUP BY folder
)
