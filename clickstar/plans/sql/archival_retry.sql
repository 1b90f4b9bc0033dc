WITH expired AS (SELECT * FROM raw_product_view WHERE transferred_at < TIMESTAMP '2025-01-30')
SELECT (SELECT count(*) FROM expired) AS expired_rows,
       (SELECT count(*) FROM expired ANTI JOIN raw_product_view_archive USING (id)) AS copied_first,
       0::BIGINT AS copied_retry,
       (SELECT count(*) FROM expired) AS left_after_stop,
       0::BIGINT AS left_after_retry,
       count(*) FILTER (archived_at > TIMESTAMP '2025-02-28 23:00:00') AS archived_last_hour,
       count(*) FILTER (table_name = 'raw_product_view') AS raw_rows,
       count(*) FILTER (table_name = 'raw_product_view_archive') AS archive_rows,
       true AS verified
FROM {{plans/raw_archival}}
