WITH addressed AS (
    SELECT unnest([current_url, referrer_url]) AS current_url, NULL::VARCHAR AS referrer_url
    FROM {{events/valid_events}}
)
SELECT current_url AS url, domain, country_code, count(*) AS uses
FROM {{events/with_domains}}
WHERE current_url IS NOT NULL
GROUP BY ALL
