-- Each visitor's active days, with the first of them.
SELECT DISTINCT ip_address, event_ts::DATE AS active_day,
       min(event_ts::DATE) OVER (PARTITION BY ip_address) AS cohort_day
FROM fact_product_view
WHERE ip_address IS NOT NULL AND event_ts IS NOT NULL
