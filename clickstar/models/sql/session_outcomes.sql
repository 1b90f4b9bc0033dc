-- Each session with the least device it started on, and whether it later added to the cart.
SELECT ip_address, session_start,
       count(*) FILTER (collection = 'cart_add' AND time_stamp > session_start) > 0
           AS added_to_cart,
       min(device_key) FILTER (time_stamp = session_start) AS device_key
FROM {{analytics/session_views}}
GROUP BY ip_address, session_start
