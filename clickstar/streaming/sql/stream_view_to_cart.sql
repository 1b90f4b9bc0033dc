WITH valid AS {{events/valid_events}}
SELECT c.kafka_partition, c.kafka_offset, c.id AS cart_id, c.product_id, v.id AS view_id,
       c.time_stamp - v.time_stamp AS seconds_to_cart
FROM (FROM valid WHERE collection = 'cart_add') c
LEFT JOIN (FROM valid WHERE collection = 'product_view' AND device_id <> '') v
    ON v.device_id = c.device_id AND v.product_id = c.product_id
       AND c.time_stamp::HUGEINT - v.time_stamp BETWEEN 0 AND 1800
QUALIFY row_number() OVER (PARTITION BY c.arrival ORDER BY v.time_stamp DESC, v.id) = 1
