WITH addressed AS (FROM fact_product_view)
SELECT * FROM {{events/with_domains}}
