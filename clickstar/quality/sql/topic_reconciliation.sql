WITH classed AS (
    SELECT kafka_partition, kafka_ts::DATE AS arrival_day,
           CASE WHEN error_reason IS NOT NULL THEN 'bad'
                WHEN id IN (SELECT view_id FROM fact_product_view) THEN 'loaded'
                WHEN arrival > min(arrival) OVER (PARTITION BY id, error_reason) THEN 'resent'
                ELSE 'pending'
           END AS class
    FROM {{events/routed_messages}}
)
SELECT kafka_partition, arrival_day, count(*) AS messages,
       count(*) FILTER (class = 'bad') AS bad_records,
       count(*) FILTER (class = 'loaded') AS already_loaded,
       count(*) FILTER (class = 'resent') AS resent,
       count(*) FILTER (class = 'pending') AS pending
FROM classed
GROUP BY ALL
