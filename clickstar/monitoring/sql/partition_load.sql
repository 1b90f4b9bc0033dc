WITH senders AS (
    SELECT kafka_partition, kafka_key, count(*) AS sent, sum(octet_length(kafka_value)) AS bytes
    FROM product_view_messages
    GROUP BY ALL
)
SELECT kafka_partition, sum(sent)::BIGINT AS messages,
       coalesce(sum(bytes), 0)::BIGINT AS payload_bytes, count(kafka_key) AS senders,
       first(kafka_key ORDER BY sent DESC, kafka_key) FILTER (kafka_key IS NOT NULL) AS busiest_key,
       max(sent) FILTER (kafka_key IS NOT NULL) / messages AS busiest_share
FROM senders
GROUP BY kafka_partition
