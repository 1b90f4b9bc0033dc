-- The facts whose referrer member is a named site other than the one being viewed.
SELECT f.* REPLACE (r.referrer_domain AS referrer_domain)
FROM {{analytics/facts_with_domains}} f JOIN dim_referrer r USING (referrer_key)
WHERE r.referrer_domain <> '' AND r.referrer_domain IS DISTINCT FROM f.domain
