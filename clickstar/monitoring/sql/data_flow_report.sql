WITH figures AS (
    SELECT count(*) FILTER (ingested_at > TIMESTAMP '2025-02-28 23:50:00') AS recent_rows,
           coalesce(date_diff('microsecond', max(ingested_at), TIMESTAMP '2025-03-01') / 6e7,
                    999999) AS ingest_lag_minutes,
           recent_rows / 10 AS processing_rate_rows_per_minute,
           (SELECT count(*) FROM bad_product_view_records
            WHERE ingested_at > TIMESTAMP '2025-02-28 23:50:00') AS bad_records
    FROM fact_product_view
)
SELECT *, recent_rows >= 1 AS throughput_ok, ingest_lag_minutes <= 15 AS lag_ok,
       bad_records <= 100 AS bad_records_ok, throughput_ok AND lag_ok AND bad_records_ok AS passed
FROM figures
