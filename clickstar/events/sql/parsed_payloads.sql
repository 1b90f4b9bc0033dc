-- The rows of `payloads` with the fields of their `payload` and its first `fault`, if any.
-- DuckDB reads standard JSON only and takes the first of a repeated name, so the cases that the
-- Spark parser tolerates beyond that are covered by tests/test_parsing.py instead.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload ELSE 'null' END::JSON AS document
    FROM payloads
), judged AS (
    SELECT *,
           coalesce(json_type(document, '$.time_stamp'), 'NULL') = 'NULL'
               OR (json_type(document, '$.time_stamp') IN ('BIGINT', 'UBIGINT')
                   AND try_cast(document ->> 'time_stamp' AS BIGINT) IS NOT NULL) AS stamp_fits,
           coalesce(json_type(document, '$.show_recommendation'), 'NULL') IN ('NULL', 'BOOLEAN')
               AS flag_fits,
           coalesce(json_type(document, '$.option'), 'NULL') IN ('NULL', 'ARRAY')
               AND list_has_all(['OBJECT', 'NULL'], json_type(document, '$.option[*]'))
               AS option_fits
    FROM documents
)
SELECT * EXCLUDE (document, stamp_fits, flag_fits, option_fits),
       document ->> 'id' AS id,
       CASE WHEN stamp_fits THEN try_cast(document ->> 'time_stamp' AS BIGINT) END AS time_stamp,
       document ->> 'ip' AS ip,
       document ->> 'user_agent' AS user_agent,
       document ->> 'resolution' AS resolution,
       document ->> 'device_id' AS device_id,
       document ->> 'api_version' AS api_version,
       document ->> 'store_id' AS store_id,
       document ->> 'local_time' AS local_time,
       CASE WHEN flag_fits THEN (document ->> 'show_recommendation') = 'true' END
           AS show_recommendation,
       document ->> 'current_url' AS current_url,
       document ->> 'referrer_url' AS referrer_url,
       document ->> 'email_address' AS email_address,
       document ->> 'collection' AS collection,
       document ->> 'product_id' AS product_id,
       CASE WHEN option_fits THEN from_json(document -> 'option', '["MAP(VARCHAR, VARCHAR)"]') END
           AS option,
       CASE WHEN trim(coalesce(payload, ''), e' \t\r\n') = '' THEN 'empty'
            WHEN NOT starts_with(ltrim(payload, e' \t\r\n'), '{') THEN 'not_object'
            WHEN json_type(document) <> 'OBJECT' THEN 'broken_json'
            WHEN NOT stamp_fits THEN 'bad_time_stamp'
            WHEN NOT flag_fits THEN 'bad_show_recommendation'
            WHEN NOT option_fits THEN 'bad_option'
            WHEN (document ->> 'id') IS NULL THEN 'missing_id'
       END AS fault
FROM judged
