-- The facts that the topic's `incoming` events add, with their members.
SELECT view_id, date_key, event_ts, event_hour, time_stamp, current_url, referrer_url, ip_address,
       collection, api_version, kafka_ts AS ingested_at, product_id, store_id, domain,
       country_code, browser, os, device_type, referrer_domain
FROM {{plans/loaded_views}}
