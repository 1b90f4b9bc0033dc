-- New ids are arbitrary, so the id column is left out.
SELECT batch_id, kafka_value, error_reason, ingested_at, false AS is_new
FROM bad_product_view_records
UNION ALL
SELECT 0, payload, error_reason, kafka_ts, true
FROM {{events/routed_messages}}
WHERE error_reason IS NOT NULL
