WITH pauses AS (
    SELECT lag(ingested_at) OVER (ORDER BY ingested_at) AS stopped_at, ingested_at AS resumed_at
    FROM fact_product_view
    QUALIFY resumed_at > stopped_at + INTERVAL 15 MINUTE
)
SELECT stopped_at, resumed_at,
       date_diff('microsecond', stopped_at, resumed_at) / 6e7 AS outage_minutes,
       count(time_stamp) AS delayed_views
FROM pauses
LEFT JOIN fact_product_view ON time_stamp > epoch(stopped_at) AND time_stamp < epoch(resumed_at)
GROUP BY ALL
