-- The events in `addressed` with everything by which the dimensions know them.
SELECT *, id AS view_id, ip AS ip_address,
       CASE WHEN user_agent IS NULL THEN 'Unknown'
            WHEN user_agent LIKE '%Edg/%' THEN 'Edge'
            WHEN user_agent LIKE '%OPR/%' THEN 'Opera'
            WHEN user_agent LIKE '%SamsungBrowser/%' THEN 'Samsung Internet'
            WHEN user_agent LIKE '%CriOS/%' THEN 'Chrome Mobile iOS'
            WHEN user_agent LIKE '%Firefox/%' AND user_agent LIKE '%Mobile%' THEN 'Firefox Mobile'
            WHEN user_agent LIKE '%Firefox/%' THEN 'Firefox'
            WHEN user_agent LIKE '%Chrome/%' AND user_agent LIKE '%Mobile%' THEN 'Chrome Mobile'
            WHEN user_agent LIKE '%Chrome/%' THEN 'Chrome'
            WHEN user_agent LIKE '%Safari/%' AND user_agent LIKE '%Mobile%' THEN 'Mobile Safari'
            WHEN user_agent LIKE '%Safari/%' THEN 'Safari'
            ELSE 'Other'
       END AS browser,
       CASE WHEN user_agent IS NULL THEN 'Unknown'
            WHEN user_agent LIKE '%Windows%' THEN 'Windows'
            WHEN user_agent LIKE '%iPhone%' OR user_agent LIKE '%iPad%' THEN 'iOS'
            WHEN user_agent LIKE '%Android%' THEN 'Android'
            WHEN user_agent LIKE '%CrOS%' THEN 'Chrome OS'
            WHEN user_agent LIKE '%Mac OS X%' THEN 'Mac OS X'
            WHEN user_agent LIKE '%Linux%' THEN 'Linux'
            ELSE 'Other'
       END AS os,
       CASE WHEN user_agent IS NULL THEN 'Unknown'
            WHEN user_agent LIKE '%iPad%' THEN 'Tablet'
            WHEN user_agent LIKE '%Android%' AND user_agent NOT LIKE '%Mobile%' THEN 'Tablet'
            WHEN user_agent LIKE '%iPhone%' OR user_agent LIKE '%Mobile%' THEN 'Mobile'
            ELSE 'Desktop'
       END AS device_type,
       CASE WHEN try_cast(local_time AS TIMESTAMP)::VARCHAR = local_time AND length(local_time) = 19
            THEN try_cast(local_time AS TIMESTAMP)
       END AS event_ts,
       hour(event_ts)::INT AS event_hour,
       strftime(event_ts, '%Y%m%d%H')::BIGINT AS date_key
FROM {{events/with_domains}}
