SELECT event_ts::DATE AS view_day,
       row_number() OVER (PARTITION BY view_day ORDER BY count(*) DESC, product_id)::INT AS place,
       product_id, count(*) AS views, count(DISTINCT ip_address) AS visitors
FROM fact_product_view JOIN dim_product USING (product_key)
WHERE event_ts IS NOT NULL
GROUP BY view_day, product_id
QUALIFY place <= 10
