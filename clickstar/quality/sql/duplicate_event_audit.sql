SELECT id AS view_id, count(*) AS messages,
       count(DISTINCT (time_stamp, ip, user_agent, api_version, store_id, local_time, current_url,
                       referrer_url, collection, product_id)) AS variants,
       count(DISTINCT kafka_partition) AS partitions,
       min(kafka_ts) AS first_at, max(kafka_ts) AS last_at, variants > 1 AS conflicting
FROM {{events/valid_events}}
GROUP BY id
HAVING messages > 1
