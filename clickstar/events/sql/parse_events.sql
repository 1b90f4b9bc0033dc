SELECT kafka_partition, kafka_offset, id, time_stamp, ip, user_agent, resolution, device_id,
       api_version, store_id, local_time, show_recommendation, current_url, referrer_url,
       email_address, collection, product_id,
       list_transform(option, lambda choice: list_sort(map_entries(choice))) AS option
FROM {{events/valid_events}}
