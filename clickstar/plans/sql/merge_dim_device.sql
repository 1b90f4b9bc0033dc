-- New keys are arbitrary, so the key column is left out.
SELECT browser, os, device_type, false AS is_new FROM dim_device
UNION
SELECT browser, os, device_type, true
FROM {{events/enriched_events}} ANTI JOIN dim_device USING (browser, os, device_type)
