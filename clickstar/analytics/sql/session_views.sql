-- The facts that have a visitor and a time, each with the start of its session.
WITH paused AS (
    SELECT *, lag(time_stamp) OVER (PARTITION BY ip_address ORDER BY time_stamp) AS previous
    FROM fact_product_view
    WHERE ip_address IS NOT NULL AND time_stamp IS NOT NULL
)
SELECT *, max(time_stamp) FILTER (previous IS NULL OR time_stamp::HUGEINT - previous > 1800)
              OVER (PARTITION BY ip_address ORDER BY time_stamp) AS session_start
FROM paused
