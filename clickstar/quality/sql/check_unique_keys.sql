WITH keys (table_name, key_kind, held) AS (
    SELECT 'fact_product_view', 'primary', list(view_id) FROM fact_product_view
    UNION ALL SELECT 'dim_date', 'primary', list(date_key::VARCHAR) FROM dim_date
    UNION ALL SELECT 'dim_device', 'primary', list(device_key::VARCHAR) FROM dim_device
    UNION ALL SELECT 'dim_product', 'primary', list(product_key::VARCHAR) FROM dim_product
    UNION ALL SELECT 'dim_store', 'primary', list(store_key::VARCHAR) FROM dim_store
    UNION ALL SELECT 'dim_referrer', 'primary', list(referrer_key::VARCHAR) FROM dim_referrer
    UNION ALL SELECT 'dim_location', 'primary', list(location_key::VARCHAR) FROM dim_location
    UNION ALL SELECT 'raw_product_view', 'primary', list(id::VARCHAR) FROM raw_product_view
    UNION ALL
    SELECT 'bad_product_view_records', 'primary', list(id::VARCHAR) FROM bad_product_view_records
    UNION ALL
    SELECT 'dim_device', 'natural', list([browser, os, device_type]::JSON::VARCHAR) FROM dim_device
    UNION ALL SELECT 'dim_product', 'natural', list(product_id) FROM dim_product
    UNION ALL SELECT 'dim_store', 'natural', list(store_id) FROM dim_store
    UNION ALL SELECT 'dim_referrer', 'natural', list(referrer_domain) FROM dim_referrer
    UNION ALL SELECT 'dim_location', 'natural', list(ip_address) FROM dim_location
), counted AS (
    SELECT *, coalesce(map_values(list_histogram(held)), []) AS copies FROM keys
)
SELECT table_name, key_kind,
       coalesce(len(held), 0) AS row_count,
       row_count - coalesce(list_count(held), 0) AS null_rows,
       len(list_filter(copies, lambda n: n > 1)) AS repeated_keys,
       row_count - null_rows - len(copies) AS surplus_rows,
       repeated_keys = 0 AND (key_kind = 'natural' OR null_rows = 0) AS passed
FROM counted
