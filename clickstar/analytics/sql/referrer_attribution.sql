WITH touched AS (
    SELECT DISTINCT ip_address, time_stamp, referrer_domain FROM {{analytics/external_views}}
), purchases AS (
    SELECT DISTINCT ip_address, time_stamp AS purchase_stamp
    FROM fact_product_view
    WHERE collection = 'purchase' AND ip_address IS NOT NULL AND time_stamp IS NOT NULL
)
SELECT p.ip_address, purchase_stamp,
       first(referrer_domain ORDER BY time_stamp DESC, referrer_domain) AS referrer_domain,
       max(time_stamp) AS touch_stamp, count(time_stamp) AS touches
FROM purchases p
LEFT JOIN touched t
    ON t.ip_address = p.ip_address AND time_stamp BETWEEN purchase_stamp - 604800 AND purchase_stamp
GROUP BY p.ip_address, purchase_stamp
