SELECT kafka_ts::DATE AS ingest_day, count(*) - count(error_reason) AS facts,
       count(error_reason) AS bad_messages
FROM (
    SELECT * FROM {{events/routed_messages}}
    QUALIFY error_reason IS NOT NULL
         OR row_number() OVER (PARTITION BY id, error_reason ORDER BY arrival) = 1
)
GROUP BY ALL
