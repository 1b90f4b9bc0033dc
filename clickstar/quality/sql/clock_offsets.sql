WITH zoned AS (
    SELECT store_id, floor((floor(epoch(event_ts)) - time_stamp + 450) / 900) * 15 AS minutes
    FROM fact_product_view LEFT JOIN dim_store USING (store_key)
    WHERE minutes IS NOT NULL
), zones AS (
    SELECT store_id, if(minutes BETWEEN -720 AND 840, minutes, NULL)::BIGINT AS zone,
           count(*) AS seen
    FROM zoned
    GROUP BY ALL
)
SELECT store_id, sum(seen)::BIGINT AS views,
       first(zone ORDER BY seen DESC, zone) FILTER (zone IS NOT NULL) AS usual_offset_minutes,
       coalesce(max(seen) FILTER (zone IS NOT NULL), 0) AS in_usual_zone,
       coalesce(max(seen) FILTER (zone IS NULL), 0) AS wrong_clocks
FROM zones
GROUP BY store_id
