WITH hits AS (SELECT *, rate_change_pct AS shown FROM ({{watched_on_latest_day}}) WHERE abs(rate_change_pct) >= 2)
SELECT * FROM alert_log
UNION ALL
{{alerts_of_hits}}
