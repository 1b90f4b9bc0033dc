-- The rows of `addressed` with the domains of their two addresses and the page's country code.
WITH cut AS (
    SELECT *, list_transform(
               list_transform([current_url, referrer_url], lambda url: regexp_extract(
                   nullif(url, ''), '^([A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 2)),
               lambda host: CASE WHEN contains(host, '[') = contains(host, ']')
                                 THEN replace(host, 'www.', '') END) AS hosts
    FROM addressed
)
SELECT * EXCLUDE (hosts),
       hosts[1] AS domain,
       -- Unicode upper-cases the sharp s to two letters, which DuckDB does not do by itself.
       CASE WHEN contains(hosts[1], '.')
            THEN upper(replace(string_split(hosts[1], '.')[-1], chr(223), 'ss'))
       END AS country_code,
       hosts[2] AS referrer_domain
FROM cut
