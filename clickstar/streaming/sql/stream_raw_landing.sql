-- New ids are arbitrary, so the id column is left out.
SELECT kafka_partition, kafka_offset, raw_data, kafka_ts AS transferred_at,
       kafka_ts::DATE AS transfer_day
FROM {{events/json_messages}}
