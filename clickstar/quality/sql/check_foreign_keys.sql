WITH members (key_column, key) AS (
    SELECT 'date_key', date_key FROM dim_date
    UNION ALL SELECT 'product_key', product_key FROM dim_product
    UNION ALL SELECT 'store_key', store_key FROM dim_store
    UNION ALL SELECT 'location_key', location_key FROM dim_location
    UNION ALL SELECT 'device_key', device_key FROM dim_device
    UNION ALL SELECT 'referrer_key', referrer_key FROM dim_referrer
), uses AS (
    SELECT key_column, key, true AS is_use
    FROM fact_product_view UNPIVOT INCLUDE NULLS (key FOR key_column IN (COLUMNS('_key$')))
), names AS (
    SELECT unnest(['date', 'product', 'store', 'location', 'device', 'referrer']) || '_key'
        AS key_column
)
SELECT key_column,
       count(is_use) FILTER (key IS NULL) AS null_rows,
       count(is_use) FILTER (is_member) AS matched_rows,
       count(key) FILTER (is_member IS NULL) AS orphan_rows,
       count(DISTINCT key) FILTER (is_member IS NULL) AS orphan_keys,
       count(is_member) FILTER (is_use IS NULL) AS unused_members,
       orphan_rows = 0 AS passed
FROM names
LEFT JOIN (
    FROM uses FULL JOIN (SELECT *, true AS is_member FROM members) USING (key_column, key)
) USING (key_column)
GROUP BY key_column
