SELECT to_timestamp(epoch(date_trunc('hour', utc))) AS hour_start, source_schema, source_table, count(*) AS changes,
       count(*) FILTER (op = 'r') AS snapshot_rows, count(*) FILTER (op = 'c') AS inserts,
       count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
       count(*) FILTER (op <> 'r' AND CAST(utc AS DATE) - rate_date > 7) AS backdated
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(committed_at)) AS utc FROM rate_changes)
GROUP BY ALL
