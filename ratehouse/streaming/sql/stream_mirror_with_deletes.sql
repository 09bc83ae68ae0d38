WITH deciding AS (
    SELECT * FROM ({{distinct_changes}})
    WHERE op = 'd' OR (is_write AND new_value IS NOT NULL)
    QUALIFY seq = max(seq) OVER (PARTITION BY rate_date, char_code)
)
SELECT rate_date, char_code, after_row.nominal AS nominal, new_value AS value, seq AS last_seq
FROM deciding
WHERE op <> 'd'
UNION ALL
SELECT rate_date, char_code, nominal, value, NULL FROM stage_rates ANTI JOIN deciding USING (rate_date, char_code)
