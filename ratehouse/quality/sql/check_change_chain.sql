WITH chained AS (
    SELECT *, lag(seq) OVER quote AS previous_seq, lag(after_row) OVER quote AS previous_row,
           coalesce(lag(op) OVER quote <> 'd', false) AS was_there
    FROM ({{distinct_changes}})
    WINDOW quote AS (PARTITION BY rate_date, char_code ORDER BY seq)
)
SELECT seq, rate_date, char_code, op, previous_seq,
       CASE
           WHEN op IN ('u', 'd') AND NOT was_there THEN 'missing_insert'
           WHEN op = 'c' AND was_there THEN 'missing_delete'
           WHEN op IN ('u', 'd') AND before_row IS NOT NULL
               AND (before_row.value, before_row.nominal) IS DISTINCT FROM (previous_row.value, previous_row.nominal)
               THEN 'before_mismatch'
       END AS problem
FROM chained
WHERE problem IS NOT NULL
