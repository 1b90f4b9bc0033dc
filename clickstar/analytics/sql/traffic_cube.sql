SELECT grouping(country_code, store_id, device_type, hour)::INT AS rolled_up,
       country_code, store_id, device_type, hour,
       count(*) AS views, count(DISTINCT f.ip_address) AS visitors
FROM fact_product_view f
LEFT JOIN dim_location USING (location_key)
LEFT JOIN dim_store USING (store_key)
LEFT JOIN dim_device USING (device_key)
LEFT JOIN dim_date USING (date_key)
GROUP BY CUBE (country_code, store_id, device_type, hour)
HAVING views > 0
