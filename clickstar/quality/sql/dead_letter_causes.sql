WITH payloads AS (
    SELECT id AS letter_id, batch_id, ingested_at, kafka_value AS payload
    FROM bad_product_view_records
)
SELECT ingested_at::DATE AS ingest_day, coalesce(fault, 'valid') AS cause, count(*) AS letters,
       count(DISTINCT (batch_id, payload)) AS distinct_letters, min(letter_id) AS first_id
FROM {{events/parsed_payloads}}
GROUP BY ALL
