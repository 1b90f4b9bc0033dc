WITH paused AS (
    SELECT *, lag(time_stamp) OVER (PARTITION BY device_id ORDER BY time_stamp) AS previous
    FROM {{events/valid_events}}
    WHERE device_id <> '' AND time_stamp IS NOT NULL
), placed AS (
    SELECT *, max(time_stamp) FILTER (previous IS NULL OR time_stamp::HUGEINT - previous > 1800)
                  OVER (PARTITION BY device_id ORDER BY time_stamp) AS session_start
    FROM paused
)
SELECT device_id, session_start, max(time_stamp) AS session_end, count(DISTINCT id) AS events,
       count(DISTINCT id) FILTER (collection = 'cart_add') AS cart_adds
FROM placed
GROUP BY device_id, session_start
