WITH texts (table_name, column_name, width, lengths) AS (
    SELECT 'dim_device', 'browser', 100, list(length(browser)) FROM dim_device
    UNION ALL SELECT 'dim_device', 'os', 100, list(length(os)) FROM dim_device
    UNION ALL SELECT 'dim_device', 'device_type', 50, list(length(device_type)) FROM dim_device
    UNION ALL SELECT 'dim_product', 'product_id', 100, list(length(product_id)) FROM dim_product
    UNION ALL SELECT 'dim_store', 'store_id', 50, list(length(store_id)) FROM dim_store
    UNION ALL
    SELECT 'dim_referrer', 'referrer_domain', 255, list(length(referrer_domain)) FROM dim_referrer
    UNION ALL SELECT 'dim_location', 'ip_address', 50, list(length(ip_address)) FROM dim_location
    UNION ALL
    SELECT 'dim_location', 'country_code', 10, list(length(country_code)) FROM dim_location
    UNION ALL SELECT 'dim_location', 'domain', 255, list(length(domain)) FROM dim_location
    UNION ALL
    SELECT 'fact_product_view', 'view_id', 100, list(length(view_id)) FROM fact_product_view
    UNION ALL
    SELECT 'fact_product_view', 'ip_address', 50, list(length(ip_address)) FROM fact_product_view
    UNION ALL
    SELECT 'fact_product_view', 'collection', 100, list(length(collection)) FROM fact_product_view
    UNION ALL
    SELECT 'fact_product_view', 'api_version', 20, list(length(api_version)) FROM fact_product_view
    UNION ALL
    SELECT 'bad_product_view_records', 'error_reason', 255, list(length(error_reason))
    FROM bad_product_view_records
)
SELECT table_name, column_name, width,
       list_max(lengths)::INT AS longest,
       coalesce(len(list_filter(lengths, lambda n: n > width)), 0) AS too_long,
       too_long = 0 AS passed
FROM texts
