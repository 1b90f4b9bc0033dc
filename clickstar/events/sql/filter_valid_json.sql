SELECT kafka_partition, kafka_offset, raw_data FROM {{events/json_messages}}
