SELECT time_bucket(INTERVAL 30 SECOND, kafka_ts) AS batch_start,
       count(*) - count(error_reason) AS valid_records,
       count(error_reason) AS bad_records,
       count(*) FILTER (error_reason = 'MISSING_VIEW_ID') AS missing_id_records,
       bad_records > 0 AS warning
FROM {{events/routed_messages}}
GROUP BY batch_start
