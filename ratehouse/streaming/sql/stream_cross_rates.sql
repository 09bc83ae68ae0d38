WITH latest AS (
    SELECT rate_date, char_code, after_row.value / after_row.nominal AS unit_rate, seq
    FROM ({{distinct_changes}})
    WHERE is_write AND isfinite(after_row.value) AND after_row.value > 0 AND after_row.nominal > 0
    QUALIFY seq = max(seq) OVER (PARTITION BY rate_date, char_code)
)
SELECT rate_date, q.char_code, q.unit_rate / usd.unit_rate AS usd_rate, q.seq, usd.seq AS usd_seq
FROM latest q JOIN latest usd USING (rate_date)
WHERE usd.char_code = 'USD' AND q.char_code <> 'USD'
