WITH days AS (
    SELECT char_code, rate_date, after_row.value AS value, seq
    FROM ({{distinct_changes}})
    WHERE is_write AND after_row.value IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY rate_date, char_code)
)
SELECT *, lag(rate_date) OVER code AS prev_date, lag(value) OVER code AS prev_value
FROM days
WINDOW code AS (PARTITION BY char_code ORDER BY rate_date)
QUALIFY lead(rate_date) OVER code IS NULL
