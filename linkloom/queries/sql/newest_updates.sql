SELECT * REPLACE (
    CASE WHEN regexp_full_match(dc_date, '[0-9]{5}')
        THEN (DATE '1899-12-31' + TRY_CAST(dc_date AS INT) - (dc_date > '00059')::INT)::VARCHAR
        ELSE dc_date END AS dc_date
)
FROM (
    SELECT coalesce(COLUMNS(* EXCLUDE (update_id, exported_at)), ''), update_id
    FROM resource_updates
    QUALIFY row_number() OVER (PARTITION BY coalesce(uuid_rda, '') ORDER BY exported_at DESC, update_id DESC) = 1
)
