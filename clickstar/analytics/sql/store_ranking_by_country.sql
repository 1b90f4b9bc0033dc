SELECT country_code, store_id, count(*) AS views,
       views / sum(views) OVER (PARTITION BY country_code) AS share,
       rank() OVER (PARTITION BY country_code ORDER BY views DESC)::INT AS place
FROM fact_product_view JOIN dim_store USING (store_key) JOIN dim_location USING (location_key)
WHERE country_code IS NOT NULL
GROUP BY country_code, store_id
