WITH steps AS (
    SELECT collection, time_stamp,
           lag(collection) OVER in_order AS previous, lead(collection) OVER in_order AS next,
           lead(time_stamp) OVER in_order - time_stamp AS seconds
    FROM (
        SELECT DISTINCT ip_address, session_start, time_stamp, collection
        FROM {{analytics/session_views}}
        WHERE collection IS NOT NULL
    )
    WINDOW in_order AS (PARTITION BY ip_address, session_start ORDER BY time_stamp, collection)
), made (from_collection, to_collection, seconds) AS (
    SELECT collection, next, seconds FROM steps
    UNION ALL
    SELECT NULL, collection, NULL FROM steps WHERE previous IS NULL
)
SELECT from_collection, to_collection, count(*) AS moves,
       moves / sum(moves) OVER (PARTITION BY from_collection) AS share,
       sum(seconds) / count(seconds) AS mean_seconds
FROM made
GROUP BY from_collection, to_collection
