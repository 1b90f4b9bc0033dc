WITH hours AS (
    SELECT hour_start, count(ingested_at) AS views
    FROM range(TIMESTAMP '2025-02-01', TIMESTAMP '2025-03-01', INTERVAL 1 HOUR) ticks (hour_start)
    LEFT JOIN fact_product_view ON date_trunc('hour', ingested_at) = hour_start
    GROUP BY ALL
), centred AS (
    SELECT *, median(views) OVER (PARTITION BY hour(hour_start)) AS usual FROM hours
)
SELECT *, median(abs(views - usual)) OVER (PARTITION BY hour(hour_start)) AS spread,
       CASE WHEN views - usual > 5 * greatest(spread, 1) THEN 'spike'
            WHEN usual - views > 5 * greatest(spread, 1) THEN 'drop'
            ELSE 'normal'
       END AS verdict
FROM centred
