-- A log row for each mart row in `hits`, whose column `shown` is the number that the message puts before "%".
SELECT (SELECT coalesce(max(alert_id), 0) FROM alert_log) + row_number() OVER (ORDER BY full_date, char_code)
           AS alert_id,
       TIMESTAMPTZ '2027-01-01 07:00:00+00' AS alert_dttm,
       full_date, char_code, rate_value, rate_prev, rate_change_abs,
       CAST(round(rate_change_pct, 4) AS DECIMAL(18, 4)) AS rate_change_pct,
       'DAILY_FX_MOVE_2PCT' AS rule_name,
       concat('Курс ', char_code, ' изменился на ', shown, '% (', rate_change_abs, ' руб.) за день ', full_date)
           AS rule_details,
       'greenplum' AS source_system,
       TIMESTAMPTZ '2027-01-01 07:00:00+00' AS load_dttm
FROM hits
