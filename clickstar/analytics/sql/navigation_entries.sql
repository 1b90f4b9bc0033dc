WITH RECURSIVE page_views AS (
    SELECT ip_address, time_stamp, current_url, min(referrer_url) AS referrer
    FROM fact_product_view
    WHERE ip_address IS NOT NULL AND time_stamp IS NOT NULL AND current_url IS NOT NULL
    GROUP BY ALL
), linked AS MATERIALIZED (
    SELECT v.*, max(p.time_stamp) AS parent_stamp
    FROM page_views v
    LEFT JOIN page_views p
        ON p.ip_address = v.ip_address AND p.current_url = v.referrer
           AND v.time_stamp::HUGEINT - p.time_stamp BETWEEN 1 AND 1800
    GROUP BY ALL
), followed AS (
    SELECT ip_address, time_stamp, current_url, 0 AS depth,
           time_stamp AS entry_stamp, current_url AS entry_url, referrer AS entry_referrer
    FROM linked
    WHERE parent_stamp IS NULL
    UNION ALL
    SELECT v.ip_address, v.time_stamp, v.current_url, depth + 1,
           entry_stamp, entry_url, entry_referrer
    FROM linked v
    JOIN followed p
        ON p.ip_address = v.ip_address AND p.time_stamp = v.parent_stamp
           AND p.current_url = v.referrer
)
SELECT * FROM followed
