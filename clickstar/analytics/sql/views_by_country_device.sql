SELECT country_code, device_type, count(*) AS views, count(product_key) AS product_views,
       count(DISTINCT f.ip_address) AS visitors
FROM fact_product_view f
LEFT JOIN dim_location USING (location_key)
LEFT JOIN dim_device USING (device_key)
GROUP BY ALL
