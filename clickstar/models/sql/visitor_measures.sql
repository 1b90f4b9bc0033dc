SELECT ip_address, count(*) AS views, count(DISTINCT event_ts::DATE) AS active_days,
       count(DISTINCT product_key) AS products,
       count(*) FILTER (collection = 'cart_add') AS cart_adds
FROM fact_product_view
WHERE ip_address IS NOT NULL
GROUP BY ip_address
