SELECT *, false AS is_new FROM dim_date
UNION
SELECT date_key, year, month, day, hour, true
FROM {{events/parse_event_times}} ANTI JOIN dim_date USING (date_key)
WHERE date_key IS NOT NULL
