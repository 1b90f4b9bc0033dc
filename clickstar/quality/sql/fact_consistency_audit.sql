SELECT ingested_at::DATE AS ingest_day,
       count(*) AS views,
       count(*) FILTER (date_key IS DISTINCT FROM strftime(event_ts, '%Y%m%d%H')::BIGINT)
           AS wrong_date_key,
       count(*) FILTER (event_hour IS DISTINCT FROM hour(event_ts)) AS wrong_hour,
       count(*) FILTER (f.ip_address IS DISTINCT FROM l.ip_address) AS wrong_location,
       count(*) FILTER (f.referrer_domain IS DISTINCT FROM r.referrer_domain) AS wrong_referrer,
       count(*) FILTER (f.country_code IS DISTINCT FROM l.country_code) AS other_country
FROM {{analytics/facts_with_domains}} f
LEFT JOIN dim_location l USING (location_key)
LEFT JOIN dim_referrer r USING (referrer_key)
GROUP BY ALL
