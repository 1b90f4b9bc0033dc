WITH seen AS (
    SELECT ip_address, product_id, count(*) OVER (PARTITION BY product_id) AS audience
    FROM fact_product_view JOIN dim_product USING (product_key)
    WHERE ip_address IS NOT NULL
    GROUP BY ip_address, product_id
)
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT
           AS place,
       b.product_id AS other_product_id, count(*) AS shared_visitors,
       count(*) / (a.audience + b.audience - count(*)) AS similarity
FROM seen a JOIN seen b ON a.ip_address = b.ip_address AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.audience, b.audience
HAVING count(*) >= 2
QUALIFY place <= 10
