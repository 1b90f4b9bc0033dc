SELECT kafka_partition, kafka_offset, view_id,
       device_key, product_key, store_key, location_key, referrer_key,
       (device_key IS NULL)::INT
           + (e.product_id IS NOT NULL AND product_key IS NULL)::INT
           + (e.store_id IS NOT NULL AND store_key IS NULL)::INT
           + (e.ip_address IS NOT NULL AND location_key IS NULL)::INT
           + (e.referrer_domain IS NOT NULL AND referrer_key IS NULL)::INT AS unresolved
FROM {{events/enriched_events}} e
LEFT JOIN dim_device USING (browser, os, device_type)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_store USING (store_id)
LEFT JOIN dim_location USING (ip_address)
LEFT JOIN dim_referrer USING (referrer_domain)
