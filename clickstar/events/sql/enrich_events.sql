SELECT kafka_partition, kafka_offset, view_id, ip_address, product_id, store_id, browser, os,
       device_type, domain, country_code, referrer_domain, event_ts, event_hour, date_key
FROM {{events/enriched_events}}
