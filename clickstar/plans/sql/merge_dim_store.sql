-- New keys are arbitrary, so the key column is left out.
SELECT store_id, false AS is_new FROM dim_store
UNION
SELECT store_id, true
FROM {{events/valid_events}} ANTI JOIN dim_store USING (store_id)
WHERE store_id IS NOT NULL
