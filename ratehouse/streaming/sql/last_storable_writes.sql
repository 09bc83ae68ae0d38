SELECT *, CAST(round(new_value, 4) AS DECIMAL(18, 4)) AS rate_value
FROM ({{distinct_changes}})
WHERE is_write AND new_value IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY rate_date, char_code)
