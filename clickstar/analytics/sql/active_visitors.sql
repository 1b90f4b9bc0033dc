SELECT midnight::DATE AS view_day,
       count(*) FILTER (active_day = midnight) AS daily_visitors,
       count(DISTINCT ip_address) AS weekly_visitors,
       count(*) FILTER (cohort_day = midnight) AS new_visitors
FROM range(TIMESTAMP '2025-02-01', TIMESTAMP '2025-03-01', INTERVAL 1 DAY) days (midnight)
LEFT JOIN {{analytics/visitor_days}} ON active_day BETWEEN midnight - INTERVAL 6 DAY AND midnight
GROUP BY midnight
