-- Every added row has a key of its own.
WITH sizes AS (
    SELECT table_name, rows_before, rows_added FROM {{streaming/stream_restart}}
    UNION ALL
    SELECT 'raw_product_view', (SELECT count(*) FROM raw_product_view), count(*)
    FROM {{plans/raw_landing}}
),
stored (table_name, keys_before) AS (
    SELECT 'fact_product_view', count(DISTINCT view_id) FROM fact_product_view
    UNION ALL SELECT 'dim_date', count(DISTINCT date_key) FROM dim_date
    UNION ALL SELECT 'dim_device', count(DISTINCT device_key) FROM dim_device
    UNION ALL SELECT 'dim_product', count(DISTINCT product_key) FROM dim_product
    UNION ALL SELECT 'dim_store', count(DISTINCT store_key) FROM dim_store
    UNION ALL SELECT 'dim_referrer', count(DISTINCT referrer_key) FROM dim_referrer
    UNION ALL SELECT 'dim_location', count(DISTINCT location_key) FROM dim_location
    UNION ALL SELECT 'bad_product_view_records', count(DISTINCT id) FROM bad_product_view_records
    UNION ALL SELECT 'raw_product_view', count(DISTINCT id) FROM raw_product_view
)
SELECT table_name, rows_before, rows_added, keys_before + rows_added AS distinct_keys
FROM sizes JOIN stored USING (table_name)
