WITH delays AS (
    SELECT store_id, floor(epoch(kafka_ts))::BIGINT - time_stamp AS delay
    FROM {{events/first_events}}
)
SELECT store_id,
       CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'future'
            WHEN delay <= 60 THEN 'on_time' WHEN delay <= 3600 THEN 'within_hour'
            WHEN delay <= 86400 THEN 'within_day' ELSE 'older'
       END AS lateness,
       count(*) AS events, max(delay) AS max_delay_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS share
FROM delays
GROUP BY store_id, lateness
