WITH incoming AS {{events/enriched_events}},
     stored_views AS (FROM fact_product_view),
     stored_locations AS (FROM dim_location)
SELECT * FROM {{plans/views_from_topic}}
