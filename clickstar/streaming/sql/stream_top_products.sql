SELECT country_code,
       row_number() OVER (PARTITION BY country_code
                          ORDER BY count(DISTINCT id) DESC, product_id)::INT AS place,
       product_id, count(DISTINCT id) AS views
FROM {{events/enriched_events}}
WHERE product_id IS NOT NULL
GROUP BY country_code, product_id
QUALIFY place <= 10
