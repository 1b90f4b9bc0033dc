SELECT event_ts::DATE AS view_day,
       fact.* EXCLUDE (date_key, product_key, store_key, location_key, device_key, referrer_key,
                       event_hour),
       hour, product_id, store_id, domain, country_code, browser, os, device_type, referrer_domain
FROM fact_product_view AS fact
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_store USING (store_key)
LEFT JOIN dim_location USING (location_key)
LEFT JOIN dim_device USING (device_key)
LEFT JOIN dim_referrer USING (referrer_key)
