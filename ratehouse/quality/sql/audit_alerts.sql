SELECT alert_id, full_date, a.char_code, m.rate_value AS current_rate, m.rate_change_pct AS current_ratio,
       CASE
           WHEN m.rate_date IS NULL THEN 'no_quote'
           WHEN coalesce(abs(m.rate_change_pct), 0) < 0.02 THEN 'withdrawn'
           WHEN a.rate_value <> m.rate_value OR a.rate_prev IS DISTINCT FROM m.rate_prev THEN 'restated'
           ELSE 'confirmed'
       END AS verdict
FROM alert_log a LEFT JOIN ({{daily_moves}}) m ON m.rate_date = full_date AND m.char_code = a.char_code
WHERE rule_name = 'DAILY_FX_MOVE_2PCT'
