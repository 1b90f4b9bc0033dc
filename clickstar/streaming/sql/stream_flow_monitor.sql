WITH windowed AS (
    SELECT error_reason,
           time_bucket(INTERVAL 5 MINUTE, kafka_ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM {{events/routed_messages}}
)
SELECT window_start, count(*) - count(error_reason) AS valid_records,
       count(error_reason) AS bad_records, valid_records / 10 AS rows_per_minute,
       valid_records >= 1 AND bad_records <= 100 AS passed
FROM windowed
GROUP BY window_start
