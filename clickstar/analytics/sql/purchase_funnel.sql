WITH RECURSIVE steps (step, collection) AS (
    VALUES (1, 'product_view'), (2, 'cart_add'), (3, 'checkout'), (4, 'purchase')
), taken AS (
    SELECT ip_address, session_start, store_key, step, time_stamp
    FROM {{analytics/session_views}} JOIN steps USING (collection)
), reached AS (
    SELECT * FROM taken WHERE step = 1
    UNION
    SELECT t.*
    FROM reached r JOIN taken t USING (ip_address, session_start, store_key)
    WHERE t.step = r.step + 1 AND t.time_stamp >= r.time_stamp
)
SELECT store_id, step, collection, count(ip_address) AS sessions,
       sessions / nullif(lag(sessions) OVER (PARTITION BY store_id ORDER BY step), 0) AS conversion
FROM (SELECT *, unnest([1, 2, 3, 4]) AS step FROM dim_store)
JOIN steps USING (step)
LEFT JOIN (SELECT DISTINCT * EXCLUDE (time_stamp) FROM reached) USING (store_key, step)
GROUP BY store_id, step, collection
