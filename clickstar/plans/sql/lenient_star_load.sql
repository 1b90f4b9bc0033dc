WITH addressed AS (SELECT * FROM {{events/routed_messages}} WHERE id IS NOT NULL),
     incoming AS {{events/with_attributes}},
     stored_views AS (FROM fact_product_view),
     stored_locations AS (FROM dim_location)
SELECT * FROM {{plans/views_from_topic}}
