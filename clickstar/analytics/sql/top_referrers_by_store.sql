SELECT store_id,
       row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, referrer_domain)::INT
           AS place,
       referrer_domain, count(*) AS views, views / sum(views) OVER (PARTITION BY store_id) AS share
FROM {{analytics/external_views}} JOIN dim_store USING (store_key)
GROUP BY store_id, referrer_domain
QUALIFY place <= 5
