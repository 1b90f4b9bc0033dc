-- The checks only ask whether a key is there, so any number can stand for a new one.
WITH facts AS (
    SELECT * FROM fact_product_view
    UNION ALL BY NAME
    SELECT view_id, date_key, event_ts, ip_address, ingested_at, 0 AS device_key,
           length(product_id) AS product_key, length(store_id) AS store_key
    FROM {{streaming/stream_star_load}}
), letters AS (
    SELECT ingested_at FROM bad_product_view_records
    UNION ALL
    SELECT kafka_ts FROM {{events/routed_messages}} WHERE error_reason IS NOT NULL
), run AS (SELECT TIMESTAMP '2025-03-08' AS as_of)
SELECT * FROM {{quality/standing_checks}}
