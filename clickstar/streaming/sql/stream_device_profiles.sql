WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY time_stamp NULLS FIRST, arrival) AS recency
    FROM {{events/valid_events}}
    WHERE device_id <> ''
)
SELECT device_id, count(*) AS messages, min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen,
       arg_max(store_id, recency) AS store_id, arg_max(product_id, recency) AS product_id,
       arg_max(resolution, recency) AS resolution
FROM ordered
GROUP BY device_id
