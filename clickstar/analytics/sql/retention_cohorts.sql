WITH days AS {{analytics/visitor_days}},
     sizes AS (SELECT cohort_day, count(DISTINCT ip_address) AS cohort_size FROM days GROUP BY ALL)
SELECT cohort_day, (active_day - cohort_day)::INT AS days_later, count(*) AS visitors, cohort_size,
       visitors / cohort_size AS retention
FROM days JOIN sizes USING (cohort_day)
GROUP BY cohort_day, days_later, cohort_size
