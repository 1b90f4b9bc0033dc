SELECT kafka_partition,
       lag(kafka_offset) OVER by_offset + 1 AS first_missing,
       kafka_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_offsets,
       lag(kafka_ts) OVER by_offset AS before_ts,
       kafka_ts AS after_ts
FROM product_view_messages
WINDOW by_offset AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY missing_offsets > 0
