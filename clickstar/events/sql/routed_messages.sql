-- Every message with its event's fields and the reason, if any, for quarantining it.
WITH payloads AS {{events/message_texts}}
SELECT *,
       CASE WHEN fault = 'missing_id' THEN 'MISSING_VIEW_ID'
            WHEN fault IS NOT NULL THEN 'MALFORMED_JSON_OR_SCHEMA_MISMATCH'
       END AS error_reason
FROM {{events/parsed_payloads}}
