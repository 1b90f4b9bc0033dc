SELECT store_id, api_version,
       count(*) AS views,
       views - count(event_ts) AS null_event_ts,
       views - count(device_key) AS null_device_key,
       views - count(ip_address) AS null_ip_address,
       views - count(DISTINCT view_id) AS duplicate_view_ids,
       count(*) FILTER (event_ts NOT BETWEEN TIMESTAMP '2024-12-01' AND TIMESTAMP '2025-03-02')
           AS invalid_timestamps,
       (20000 * count(product_key) + views) // (2 * views) / 100 AS product_coverage_pct,
       product_coverage_pct >= 40 AS coverage_ok
FROM fact_product_view LEFT JOIN dim_store USING (store_key)
GROUP BY store_id, api_version
