WITH addresses AS (
    SELECT *, split_part(current_url, '#', 1) AS address,
           string_split(address[strpos(address, '?') + 1:], '&') AS parameters
    FROM fact_product_view
    WHERE contains(address, '?')
)
SELECT list_filter(parameters, lambda p: starts_with(p, 'utm_source='))[1][12:] AS utm_source,
       list_filter(parameters, lambda p: starts_with(p, 'utm_campaign='))[1][14:] AS utm_campaign,
       count(*) AS views, count(DISTINCT ip_address) AS visitors,
       count(*) FILTER (collection = 'cart_add') AS cart_adds
FROM addresses
WHERE utm_source IS NOT NULL
GROUP BY ALL
