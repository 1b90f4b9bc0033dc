WITH hours AS (
    SELECT DISTINCT store_id,
           unnest(range(TIMESTAMP '2025-02-01', TIMESTAMP '2025-03-01', INTERVAL 1 HOUR))
               AS hour_start
    FROM dim_store
), seen AS (
    SELECT store_id, date_trunc('hour', event_ts) AS seen_at
    FROM fact_product_view JOIN dim_store USING (store_key)
)
SELECT h.store_id, hour_start,
       count(*) FILTER (seen_at = hour_start) AS views,
       count(*) FILTER (seen_at > hour_start - INTERVAL 24 HOUR) AS views_24h,
       count(*) FILTER (seen_at = hour_start - INTERVAL 24 HOUR) AS views_day_before
FROM hours h
LEFT JOIN seen s
    ON s.store_id = h.store_id AND seen_at BETWEEN hour_start - INTERVAL 24 HOUR AND hour_start
GROUP BY ALL
