SELECT rate_date, char_code, seq, op, committed_at,
       after_row.nominal AS nominal, after_row.name AS name, after_row.value AS value,
       count(*) FILTER (is_write) OVER quote AS writes,
       coalesce(max(seq) FILTER (op = 'd') OVER quote > seq, false) AS deleted_at_source
FROM ({{distinct_changes}})
WINDOW quote AS (PARTITION BY rate_date, char_code)
QUALIFY seq = max(seq) FILTER (is_write) OVER quote
