WITH payloads AS (
    SELECT transferred_at::DATE AS transfer_day, raw_data AS payload FROM raw_product_view
)
SELECT transfer_day, transfer_day + 30 AS expires_on, count(*) AS raw_rows,
       count(fault) AS invalid_rows, count(DISTINCT id) FILTER (fault IS NULL) AS events,
       count(DISTINCT id) FILTER (fault IS NULL AND view_id IS NULL) AS missing_from_star
FROM {{events/parsed_payloads}}
LEFT JOIN (SELECT DISTINCT view_id FROM fact_product_view) ON id = view_id
GROUP BY transfer_day
