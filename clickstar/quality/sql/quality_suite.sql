WITH facts AS (FROM fact_product_view),
     letters AS (FROM bad_product_view_records),
     run AS (SELECT TIMESTAMP '2025-03-01' AS as_of)
SELECT * FROM {{quality/standing_checks}}
