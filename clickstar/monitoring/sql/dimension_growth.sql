WITH incoming AS MATERIALIZED {{events/enriched_events}},
arrivals (table_name, stored, arrival_day) AS (
    SELECT 'dim_date', (SELECT count(*) FROM dim_date), min(kafka_ts)::DATE
    FROM incoming ANTI JOIN dim_date USING (date_key)
    GROUP BY date_key HAVING date_key IS NOT NULL
    UNION ALL
    SELECT 'dim_device', (SELECT count(*) FROM dim_device), min(kafka_ts)::DATE
    FROM incoming ANTI JOIN dim_device USING (browser, os, device_type)
    GROUP BY browser, os, device_type
    UNION ALL
    SELECT 'dim_product', (SELECT count(*) FROM dim_product), min(kafka_ts)::DATE
    FROM incoming ANTI JOIN dim_product USING (product_id)
    GROUP BY product_id HAVING product_id IS NOT NULL
    UNION ALL
    SELECT 'dim_store', (SELECT count(*) FROM dim_store), min(kafka_ts)::DATE
    FROM incoming ANTI JOIN dim_store USING (store_id)
    GROUP BY store_id HAVING store_id IS NOT NULL
    UNION ALL
    SELECT 'dim_referrer', (SELECT count(*) FROM dim_referrer), min(kafka_ts)::DATE
    FROM incoming ANTI JOIN dim_referrer USING (referrer_domain)
    GROUP BY referrer_domain HAVING referrer_domain IS NOT NULL
    UNION ALL
    SELECT 'dim_location', (SELECT count(*) FROM dim_location), min(kafka_ts)::DATE
    FROM incoming ANTI JOIN dim_location USING (ip_address)
    GROUP BY ip_address HAVING ip_address IS NOT NULL
)
SELECT table_name, arrival_day, count(*) AS new_members,
       (stored + sum(new_members) OVER (PARTITION BY table_name ORDER BY arrival_day))::BIGINT
           AS members
FROM arrivals
GROUP BY table_name, stored, arrival_day
