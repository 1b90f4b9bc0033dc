WITH filled AS (
    SELECT 'fact_product_view' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM fact_product_view
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_date
    UNION ALL BY NAME
    SELECT 'dim_device' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_device
    UNION ALL BY NAME
    SELECT 'dim_product' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_product
    UNION ALL BY NAME
    SELECT 'dim_store' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_store
    UNION ALL BY NAME
    SELECT 'dim_referrer' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_referrer
    UNION ALL BY NAME
    SELECT 'dim_location' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_location
    UNION ALL BY NAME
    SELECT 'bad_product_view_records' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM bad_product_view_records
    UNION ALL BY NAME
    SELECT 'raw_product_view' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM raw_product_view
    UNION ALL BY NAME
    SELECT 'raw_product_view_archive' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM raw_product_view_archive
)
SELECT table_name, column_name, ordinal_position::INT AS ordinal, row_count,
       row_count - present AS null_count
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present
)
JOIN information_schema.columns USING (table_name, column_name)
