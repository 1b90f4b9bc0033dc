WITH paced AS (
    SELECT ip_address, time_stamp,
           count(*) OVER (PARTITION BY ip_address ORDER BY time_stamp RANGE 59 PRECEDING) AS pace
    FROM {{analytics/session_views}}
)
SELECT ip_address, max(pace) AS peak_views,
       first(time_stamp ORDER BY pace DESC, time_stamp) AS peak_stamp,
       count(*) FILTER (pace >= 20) AS burst_views, count(*) AS views,
       count(*) / (SELECT count(*) FROM paced) AS traffic_share
FROM paced
GROUP BY ip_address
HAVING peak_views >= 20
