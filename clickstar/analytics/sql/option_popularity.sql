WITH choices AS (
    SELECT DISTINCT id, product_id, collection,
           choice['label'] AS option_label, choice['value'] AS option_value
    FROM (SELECT *, unnest(option) AS choice FROM {{events/first_events}})
)
SELECT product_id, option_label, option_value, count(*) AS events,
       count(*) FILTER (collection = 'cart_add') AS cart_adds,
       count(*) / sum(count(*)) OVER (PARTITION BY product_id, option_label) AS share
FROM choices
WHERE product_id IS NOT NULL AND option_label IS NOT NULL AND option_value IS NOT NULL
GROUP BY product_id, option_label, option_value
