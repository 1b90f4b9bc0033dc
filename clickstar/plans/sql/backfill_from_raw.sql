WITH payloads AS (
    SELECT id AS raw_id, raw_data AS payload, row_number() OVER (ORDER BY id, raw_data) AS arrival
    FROM (FROM raw_product_view UNION ALL BY NAME FROM raw_product_view_archive)
), addressed AS (
    SELECT * FROM {{events/parsed_payloads}} WHERE fault IS NULL
), incoming AS {{events/with_attributes}},
stored_views AS (FROM fact_product_view),
stored_locations AS (FROM dim_location)
SELECT view_id, raw_id, event_ts, ip_address, collection, product_id, store_id, country_code,
       device_type, referrer_domain
FROM {{plans/loaded_views}}
