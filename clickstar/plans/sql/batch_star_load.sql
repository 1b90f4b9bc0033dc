WITH incoming AS {{events/enriched_events}},
     stored_views AS (FROM fact_product_view LIMIT 0),
     stored_locations AS (FROM dim_location LIMIT 0)
SELECT * FROM {{plans/views_from_topic}}
