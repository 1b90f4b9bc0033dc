SELECT user_agent, browser, os, device_type, count(*) AS events
FROM {{events/enriched_events}}
GROUP BY ALL
