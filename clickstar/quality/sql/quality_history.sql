SELECT run_at,
       count(ingested_at) AS recent_rows,
       recent_rows - count(view_id) AS null_view_id,
       recent_rows - count(event_ts) AS null_event_ts,
       recent_rows - count(store_key) AS null_store_key,
       recent_rows - count(device_key) AS null_device_key,
       recent_rows - count(date_key) AS null_date_key,
       recent_rows - count(ip_address) AS null_ip_address,
       recent_rows - count(DISTINCT view_id) AS duplicate_view_ids,
       bad_records,
       recent_rows > 0 AND bad_records < 100
           AND null_view_id + null_event_ts + null_store_key + null_device_key + null_date_key
               + null_ip_address + duplicate_view_ids = 0 AS passed
FROM (
    SELECT run_at, count(id) AS bad_records
    FROM generate_series(TIMESTAMP '2025-02-01 01:00:00', TIMESTAMP '2025-03-01', INTERVAL 1 HOUR)
        AS runs (run_at)
    LEFT JOIN bad_product_view_records
        ON ingested_at > run_at - INTERVAL 2 HOUR AND ingested_at <= run_at
    GROUP BY run_at
)
LEFT JOIN fact_product_view ON ingested_at > run_at - INTERVAL 2 HOUR AND ingested_at <= run_at
GROUP BY run_at, bad_records
