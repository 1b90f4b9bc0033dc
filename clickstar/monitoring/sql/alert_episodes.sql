WITH numbered AS (
    SELECT *, count(*) FILTER (passed) OVER (ORDER BY run_at) AS episode
    FROM {{monitoring/flow_history}}
)
SELECT nullif(max(run_at), TIMESTAMP '2025-03-01') + INTERVAL 5 MINUTE AS recovered_at,
       min(run_at) AS first_failed_at, count(*) AS failed_runs,
       count(*) FILTER (recent_rows = 0) AS silent_runs,
       max(ingest_lag_minutes) AS worst_lag_minutes, max(bad_records) AS most_bad_records
FROM numbered
WHERE NOT passed
GROUP BY episode
