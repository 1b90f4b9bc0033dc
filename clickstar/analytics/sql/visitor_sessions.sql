SELECT ip_address, session_start, max(time_stamp) AS session_end, count(*) AS views,
       count(DISTINCT product_key) AS products,
       first(current_url ORDER BY time_stamp, current_url NULLS LAST) AS entry_url,
       first(current_url ORDER BY time_stamp DESC, current_url NULLS LAST) AS exit_url,
       count(*) FILTER (collection = 'purchase') > 0 AS purchased
FROM {{analytics/session_views}}
GROUP BY ip_address, session_start
