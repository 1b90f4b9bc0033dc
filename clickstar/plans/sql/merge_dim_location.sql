-- New keys are arbitrary, so the key column is left out.
SELECT ip_address, domain, country_code, false AS is_new FROM dim_location
UNION ALL
SELECT ip_address, domain, country_code, true
FROM {{events/enriched_events}} ANTI JOIN dim_location USING (ip_address)
WHERE ip_address IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ip_address ORDER BY arrival) = 1
