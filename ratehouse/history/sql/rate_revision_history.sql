WITH events AS (
    SELECT *, CASE WHEN is_write THEN (after_row.value, after_row.nominal) END AS price
    FROM ({{distinct_changes}})
    WHERE is_write OR op = 'd'
),
linked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER quote AS starts,
           lead(committed_at) OVER quote AS next_at, lead(op) OVER quote AS next_op
    FROM events
    WINDOW quote AS (PARTITION BY rate_date, char_code ORDER BY seq)
),
numbered AS (
    SELECT *, CAST(count(*) FILTER (starts) OVER (PARTITION BY rate_date, char_code ORDER BY seq) AS INTEGER) AS version
    FROM linked
    WHERE is_write
)
SELECT rate_date, char_code, version,
       first(after_row.value ORDER BY seq) AS value, first(after_row.nominal ORDER BY seq) AS nominal,
       count(*) AS writes, min(seq) AS first_seq, first(committed_at ORDER BY seq) AS valid_from,
       last(next_at ORDER BY seq) AS valid_to,
       last(CASE WHEN next_op = 'd' THEN 'delete' WHEN next_op <> 'd' THEN 'correction' END ORDER BY seq) AS ended_by
FROM numbered
GROUP BY rate_date, char_code, version
