-- New keys are arbitrary, so the key column is left out.
SELECT referrer_domain, false AS is_new FROM dim_referrer
UNION
SELECT referrer_domain, true
FROM {{events/enriched_events}} ANTI JOIN dim_referrer USING (referrer_domain)
WHERE referrer_domain IS NOT NULL
