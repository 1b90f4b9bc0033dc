WITH positions AS (
    SELECT consumer_group, kafka_partition, arg_max(next_offset, commit_id) AS next_offset
    FROM consumer_commits
    GROUP BY ALL
), offered AS (
    SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM positions)) AS consumer_group
    FROM product_view_messages
)
SELECT consumer_group, kafka_partition, next_offset,
       min(kafka_offset) AS earliest_offset, max(kafka_offset) AS latest_offset,
       count(*) FILTER (kafka_offset >= next_offset OR next_offset IS NULL) AS unread_messages,
       min(kafka_ts) FILTER (kafka_offset >= next_offset OR next_offset IS NULL)
           AS oldest_unread_at,
       greatest(earliest_offset - next_offset, 0) AS expired_offsets,
       expired_offsets > 0 AS stale
FROM offered LEFT JOIN positions USING (consumer_group, kafka_partition)
GROUP BY consumer_group, kafka_partition, next_offset
