WITH old AS ({{daily_moves}}),
rates AS (
    SELECT rate_date, char_code, CAST(round(coalesce(r.value, s.value), 4) AS DECIMAL(18, 4)) AS rate_value
    FROM stage_rates s FULL JOIN raw_rates r USING (rate_date, char_code)
)
SELECT rate_date AS full_date, char_code, CASE WHEN old.rate_value IS NULL THEN 'insert' ELSE 'update' END AS action,
       new.rate_value, new.rate_prev, new.rate_change_abs, new.rate_change_pct
FROM ({{moves_of_rates}}) new LEFT JOIN old USING (rate_date, char_code)
WHERE new.rate_value IS DISTINCT FROM old.rate_value OR new.rate_prev IS DISTINCT FROM old.rate_prev
