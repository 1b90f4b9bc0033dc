SELECT store_id, date_key, count(DISTINCT id) AS views, count(DISTINCT ip) AS visitors,
       count(DISTINCT id) FILTER (collection = 'purchase') AS purchases
FROM {{events/enriched_events}}
WHERE date_key IS NOT NULL
GROUP BY ALL
