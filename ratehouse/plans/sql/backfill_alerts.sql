WITH hits AS (
    SELECT *, NULL AS shown
    FROM (SELECT *, rate_date AS full_date FROM ({{daily_moves}}))
    ANTI JOIN (SELECT * FROM alert_log WHERE rule_name = 'DAILY_FX_MOVE_2PCT') USING (full_date, char_code)
    WHERE abs(rate_change_pct) >= 0.02
)
SELECT alert_id, full_date, char_code, rate_value, rate_prev, rate_change_abs, rate_change_pct
FROM ({{alerts_of_hits}})
