WITH facts AS (FROM fact_product_view), measured (check_name, actual, operator, expected) AS (
    SELECT 'distinct_ips', count(DISTINCT ip_address), 'gt', 0 FROM facts
    UNION ALL SELECT 'store_count', count(*), 'lte', 100 FROM dim_store
    UNION ALL SELECT 'referred_views', count(referrer_key), 'gte', 1000 FROM facts
    UNION ALL SELECT 'longest_url', max(length(current_url)), 'lt', 2048 FROM facts
    UNION ALL SELECT 'purchases', count(*), 'eq', NULL FROM facts WHERE collection = 'purchase'
    UNION ALL SELECT 'distinct_versions', count(DISTINCT api_version), 'ne', 0 FROM facts
    UNION ALL SELECT 'worst_hour', max(event_hour), 'eq', 0 FROM facts WHERE event_hour > 23
    UNION ALL
    SELECT 'negative_hour', coalesce(min(event_hour), 0), 'eq', 0 FROM facts WHERE event_hour < 0
)
SELECT * FROM {{quality/verdicts}}
