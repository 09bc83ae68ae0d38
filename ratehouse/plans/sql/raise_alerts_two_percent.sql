WITH hits AS (
    SELECT *, CAST(CAST(rate_change_pct AS DECIMAL(24, 6)) * 100 AS DECIMAL(20, 4)) AS shown
    FROM ({{watched_on_latest_day}})
    ANTI JOIN (SELECT * FROM alert_log WHERE rule_name = 'DAILY_FX_MOVE_2PCT') USING (full_date, char_code)
    WHERE abs(rate_change_pct) >= 0.02
)
{{alerts_of_hits}}
