-- DuckDB's parser allows a trailing comma, so that is looked for outside the strings.
SELECT kafka_partition, kafka_offset, kafka_ts, try(decode(kafka_value)) AS raw_data
FROM product_view_messages
WHERE json_valid(raw_data)
  AND NOT regexp_matches(regexp_replace(raw_data, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]')
