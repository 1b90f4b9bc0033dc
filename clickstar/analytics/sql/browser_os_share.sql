SELECT event_ts::DATE AS view_day, browser, os, count(*) AS views,
       views / sum(views) OVER (PARTITION BY view_day) AS day_share,
       views / sum(views) OVER (PARTITION BY view_day, os) AS os_share
FROM fact_product_view LEFT JOIN dim_device USING (device_key)
WHERE event_ts IS NOT NULL
GROUP BY view_day, browser, os
