-- The weighted edges that PageRank runs on. A product that nobody moved to has a null source.
WITH stops AS (
    SELECT DISTINCT ip_address, time_stamp, product_id
    FROM fact_product_view JOIN dim_product USING (product_key)
    WHERE ip_address IS NOT NULL AND time_stamp IS NOT NULL
), arrivals AS (
    SELECT product_id AS target,
           CASE WHEN time_stamp::HUGEINT - lag(time_stamp) OVER in_order <= 1800
                THEN nullif(lag(product_id) OVER in_order, product_id)
           END AS source
    FROM stops
    WINDOW in_order AS (PARTITION BY ip_address ORDER BY time_stamp, product_id)
)
SELECT source, target, count(source) AS weight FROM arrivals GROUP BY ALL
