SELECT kafka_partition, kafka_offset, event_ts, date_key, year(event_ts)::INT AS year,
       month(event_ts)::INT AS month, day(event_ts)::INT AS day, event_hour AS hour
FROM {{events/enriched_events}}
