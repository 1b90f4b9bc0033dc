WITH runs AS (
    SELECT run_at, run_at - INTERVAL 10 MINUTE AS since
    FROM generate_series(TIMESTAMP '2025-02-01 00:05:00', TIMESTAMP '2025-03-01', INTERVAL 5 MINUTE)
        AS ticks (run_at)
), figures AS (
    SELECT run_at,
           (SELECT count(*) FROM fact_product_view f
            WHERE f.ingested_at > since AND f.ingested_at <= run_at) AS recent_rows,
           coalesce(date_diff('microsecond', latest.ingested_at, run_at) / 6e7, 999999)
               AS ingest_lag_minutes,
           (SELECT count(*) FROM bad_product_view_records b
            WHERE b.ingested_at > since AND b.ingested_at <= run_at) AS bad_records
    FROM runs ASOF LEFT JOIN fact_product_view latest ON run_at >= latest.ingested_at
)
SELECT run_at, recent_rows, ingest_lag_minutes,
       recent_rows / 10 AS processing_rate_rows_per_minute, bad_records,
       recent_rows >= 1 AND ingest_lag_minutes <= 15 AND bad_records <= 100 AS passed
FROM figures
