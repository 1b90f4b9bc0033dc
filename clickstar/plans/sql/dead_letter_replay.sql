WITH payloads AS (
    SELECT id AS letter_id, kafka_value AS payload FROM bad_product_view_records
), addressed AS {{events/parsed_payloads}},
judged AS (
    SELECT *,
           CASE WHEN view_id IS NULL THEN 'unreadable'
                WHEN view_id IN (SELECT view_id FROM fact_product_view) THEN 'already_loaded'
                WHEN letter_id > min(letter_id) OVER (PARTITION BY view_id) THEN 'repeat'
                ELSE 'loaded'
           END AS outcome
    FROM {{events/with_attributes}}
)
SELECT letter_id, view_id, outcome,
       if(outcome = 'loaded', time_stamp, NULL) AS time_stamp,
       if(outcome = 'loaded', event_ts, NULL) AS event_ts,
       if(outcome = 'loaded', product_id, NULL) AS product_id,
       if(outcome = 'loaded', store_id, NULL) AS store_id
FROM judged
