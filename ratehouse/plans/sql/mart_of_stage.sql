-- The mart that a warehouse load of stage leads to, with the rows that the default alert rule fires on.
SELECT CAST(strftime(rate_date, '%Y%m%d') AS BIGINT) AS date_key, rate_date AS full_date, char_code,
       first_value(name) OVER newest_first AS currency_name, first_value(nominal) OVER newest_first AS nominal,
       rate_value, rate_prev, rate_change_abs, rate_change_pct, load_dttm,
       rate_date = max(rate_date) OVER () AND char_code IN ('USD', 'EUR', 'CNY')
           AND coalesce(abs(rate_change_pct) >= 2, false) AS alerted
FROM ({{daily_moves}})
WINDOW newest_first AS (PARTITION BY char_code ORDER BY rate_date DESC)
