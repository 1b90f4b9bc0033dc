SELECT product_id,
       count(*) FILTER (event_ts >= TIMESTAMP '2025-02-22') AS recent_views,
       count(*) - recent_views AS earlier_views,
       recent_views - earlier_views AS gain,
       gain / nullif(earlier_views, 0) AS growth,
       rank() OVER (ORDER BY gain DESC) AS place
FROM fact_product_view JOIN dim_product USING (product_key)
WHERE event_ts::DATE BETWEEN DATE '2025-02-15' AND DATE '2025-02-28'
GROUP BY product_id
