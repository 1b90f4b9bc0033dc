-- New ids are arbitrary, so the id column is left out.
WITH positions AS (
    SELECT kafka_partition, arg_max(next_offset, commit_id) AS next_offset
    FROM consumer_commits
    WHERE consumer_group = 'raw-transfer'
    GROUP BY ALL
)
SELECT kafka_partition, kafka_offset,
       if(row_number() OVER (ORDER BY kafka_offset, kafka_partition) <= 1000, 1, 2) AS run_number,
       raw_data, kafka_ts AS transferred_at
FROM {{events/json_messages}} LEFT JOIN positions USING (kafka_partition)
WHERE next_offset IS NULL OR kafka_offset >= next_offset
