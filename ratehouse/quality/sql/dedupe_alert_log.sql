SELECT full_date, char_code, rule_name, alert_id, alert_dttm, rate_value, rate_change_pct,
       count(*) OVER same AS entries,
       max(alert_dttm) OVER same AS last_alert_dttm,
       count(DISTINCT rate_value) OVER same > 1 AS rate_differs
FROM alert_log
WINDOW same AS (PARTITION BY full_date, char_code, rule_name)
QUALIFY row_number() OVER (same ORDER BY alert_dttm, alert_id) = 1
