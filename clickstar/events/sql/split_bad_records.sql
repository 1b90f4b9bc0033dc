SELECT kafka_partition, kafka_offset, error_reason IS NULL AS is_valid, error_reason
FROM {{events/routed_messages}}
