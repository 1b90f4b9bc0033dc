-- Every message with its bytes as text. Each maximal ill-formed sequence becomes U+FFFD.
SELECT kafka_partition, kafka_offset, kafka_ts,
       row_number() OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset) AS arrival,
       coalesce(try(decode(kafka_value)), array_to_string(list_transform(
           regexp_extract_all(hex(if(try(decode(kafka_value)) IS NULL, kafka_value, NULL)),
               '(C[2-F]|D.)[89AB].'
               || '|(E0[AB].|ED[89].|E[1-9ABCEF][89AB].)([89AB].)?'
               || '|(F0[9AB].|F48.|F[1-3][89AB].)([89AB].){0,2}'
               || '|..'),
           lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))), '')) AS payload
FROM product_view_messages
