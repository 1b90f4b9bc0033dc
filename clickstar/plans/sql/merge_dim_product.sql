-- New keys are arbitrary, so the key column is left out.
SELECT product_id, false AS is_new FROM dim_product
UNION
SELECT product_id, true
FROM {{events/valid_events}} ANTI JOIN dim_product USING (product_id)
WHERE product_id IS NOT NULL
