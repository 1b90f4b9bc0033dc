SELECT id AS view_id, kafka_partition, kafka_offset, kafka_ts, time_stamp, product_id, store_id,
       collection
FROM {{events/first_events}}
