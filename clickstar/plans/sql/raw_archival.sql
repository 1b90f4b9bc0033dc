SELECT 'raw_product_view' AS table_name, *, NULL::TIMESTAMP AS archived_at
FROM raw_product_view
WHERE transferred_at IS NULL OR transferred_at >= TIMESTAMP '2025-01-30'
UNION ALL
SELECT 'raw_product_view_archive', * FROM raw_product_view_archive
UNION ALL
SELECT 'raw_product_view_archive', *, TIMESTAMP '2025-03-01'
FROM raw_product_view ANTI JOIN raw_product_view_archive USING (id)
WHERE transferred_at < TIMESTAMP '2025-01-30'
