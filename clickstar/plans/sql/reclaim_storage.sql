SELECT table_name, transferred_at::DATE AS transfer_day, count(*) AS live_rows,
       count(DISTINCT id) AS distinct_ids, count(*) AS stored_rows, min(transferred_at) AS oldest_at
FROM {{plans/raw_archival}}
GROUP BY ALL
