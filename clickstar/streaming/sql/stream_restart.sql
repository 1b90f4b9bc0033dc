WITH incoming AS MATERIALIZED {{events/enriched_events}},
sizes (table_name, rows_before, rows_added) AS (
    SELECT 'fact_product_view', (SELECT count(*) FROM fact_product_view), count(DISTINCT view_id)
    FROM incoming ANTI JOIN fact_product_view USING (view_id)
    UNION ALL
    SELECT 'dim_date', (SELECT count(*) FROM dim_date), count(DISTINCT date_key)
    FROM incoming ANTI JOIN dim_date USING (date_key)
    UNION ALL
    SELECT 'dim_device', (SELECT count(*) FROM dim_device),
           count(DISTINCT (browser, os, device_type))
    FROM incoming ANTI JOIN dim_device USING (browser, os, device_type)
    UNION ALL
    SELECT 'dim_product', (SELECT count(*) FROM dim_product), count(DISTINCT product_id)
    FROM incoming ANTI JOIN dim_product USING (product_id)
    UNION ALL
    SELECT 'dim_store', (SELECT count(*) FROM dim_store), count(DISTINCT store_id)
    FROM incoming ANTI JOIN dim_store USING (store_id)
    UNION ALL
    SELECT 'dim_referrer', (SELECT count(*) FROM dim_referrer), count(DISTINCT referrer_domain)
    FROM incoming ANTI JOIN dim_referrer USING (referrer_domain)
    UNION ALL
    SELECT 'dim_location', (SELECT count(*) FROM dim_location), count(DISTINCT ip_address)
    FROM incoming ANTI JOIN dim_location USING (ip_address)
    UNION ALL
    SELECT 'bad_product_view_records', (SELECT count(*) FROM bad_product_view_records),
           (SELECT count(*) FROM product_view_messages) - count(*)
    FROM incoming
)
SELECT *, rows_before + rows_added AS rows_after FROM sizes
