WITH activity (table_name, recent_rows, latest_at) AS (
    SELECT 'fact_product_view', count(*) FILTER (ingested_at > TIMESTAMP '2025-02-28 23:30:00'),
           max(ingested_at)
    FROM fact_product_view
    UNION ALL
    SELECT 'raw_product_view', count(*) FILTER (transferred_at > TIMESTAMP '2025-02-28 23:30:00'),
           max(transferred_at)
    FROM raw_product_view
)
SELECT *,
       coalesce(date_diff('microsecond', latest_at, TIMESTAMP '2025-03-01') / 6e7, 999999)
           AS ingest_lag_minutes,
       recent_rows >= 1 AND ingest_lag_minutes <= 30 AS passed
FROM activity
