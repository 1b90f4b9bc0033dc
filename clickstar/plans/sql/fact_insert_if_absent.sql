SELECT view_id, time_stamp, ip_address, current_url, collection, ingested_at, false AS is_new
FROM fact_product_view
UNION ALL
SELECT id, time_stamp, ip, current_url, collection, kafka_ts, true
FROM {{events/valid_events}} ANTI JOIN fact_product_view ON id = view_id
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival) = 1
