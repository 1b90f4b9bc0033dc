WITH members AS (
    SELECT r.transferred_at, m.key AS field_name,
           CASE m.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number'
                       WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                       ELSE lower(m.type)
           END AS json_type
    FROM raw_product_view r,
         json_each(if(try(json_type(raw_data)) = 'OBJECT', raw_data, '{}')) m
    QUALIFY row_number() OVER (PARTITION BY r.id, m.key ORDER BY m.id DESC) = 1
)
SELECT field_name, json_type, count(*) AS documents,
       min(transferred_at) AS first_seen, max(transferred_at) AS last_seen,
       CASE WHEN field_name = 'time_stamp' THEN 'integer'
            WHEN field_name = 'show_recommendation' THEN 'boolean'
            WHEN field_name = 'option' THEN 'array'
            WHEN field_name IN ('id', 'ip', 'user_agent', 'resolution', 'device_id', 'api_version',
                                'store_id', 'local_time', 'current_url', 'referrer_url',
                                'email_address', 'collection', 'product_id') THEN 'string'
       END AS declared_type,
       declared_type IS NULL OR json_type NOT IN ('null', declared_type) AS drifted
FROM members
GROUP BY field_name, json_type
