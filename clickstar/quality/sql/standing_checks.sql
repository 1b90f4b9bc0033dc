-- The twelve checks on `facts` and `letters` at the time in `run`.
WITH recent AS (
    SELECT * FROM facts WHERE ingested_at > (FROM run) - INTERVAL 2 HOUR
), measured (check_name, actual, operator, expected) AS (
    SELECT 'fact_table_not_empty', count(*), 'gt', 0 FROM facts
    UNION ALL SELECT 'recent_streaming_ingest_exists', count(*), 'gt', 0 FROM recent
    UNION ALL SELECT 'no_null_view_id', count(*) - count(view_id), 'eq', 0 FROM recent
    UNION ALL SELECT 'no_null_event_ts', count(*) - count(event_ts), 'eq', 0 FROM recent
    UNION ALL SELECT 'no_null_store_key', count(*) - count(store_key), 'eq', 0 FROM recent
    UNION ALL SELECT 'no_null_device_key', count(*) - count(device_key), 'eq', 0 FROM recent
    UNION ALL SELECT 'no_null_date_key', count(*) - count(date_key), 'eq', 0 FROM recent
    UNION ALL SELECT 'no_null_ip_address', count(*) - count(ip_address), 'eq', 0 FROM recent
    UNION ALL
    SELECT 'no_duplicate_view_ids', count(*) - count(DISTINCT view_id), 'eq', 0 FROM recent
    UNION ALL
    SELECT 'no_invalid_event_timestamps', count(*), 'eq', 0
    FROM facts
    WHERE event_ts > (FROM run) + INTERVAL 1 DAY OR event_ts < (FROM run) - INTERVAL 90 DAY
    UNION ALL
    SELECT 'product_key_coverage_above_40pct',
           (20000 * count(product_key) + count(*)) // nullif(2 * count(*), 0) / 100, 'gte', 40
    FROM facts
    UNION ALL
    SELECT 'bad_json_rate_below_threshold', count(*), 'lt', 100
    FROM letters
    WHERE ingested_at > (FROM run) - INTERVAL 2 HOUR
)
SELECT * FROM {{quality/verdicts}}
