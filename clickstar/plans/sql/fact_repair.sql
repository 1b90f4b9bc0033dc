WITH kept AS (
    SELECT * FROM fact_product_view
    WHERE view_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY view_id
        ORDER BY ingested_at, date_key, product_key, store_key, location_key, device_key,
                 referrer_key, event_ts, event_hour, time_stamp, current_url, referrer_url,
                 ip_address, collection, api_version) = 1
)
SELECT f.* REPLACE (
           t.date_key AS date_key, p.product_key AS product_key, s.store_key AS store_key,
           l.location_key AS location_key, d.device_key AS device_key,
           r.referrer_key AS referrer_key)
FROM kept f
LEFT JOIN dim_date t ON t.date_key = f.date_key
LEFT JOIN dim_product p ON p.product_key = f.product_key
LEFT JOIN dim_store s ON s.store_key = f.store_key
LEFT JOIN dim_location l ON l.location_key = f.location_key
LEFT JOIN dim_device d ON d.device_key = f.device_key
LEFT JOIN dim_referrer r ON r.referrer_key = f.referrer_key
