SELECT char_code, rate_date, name, nominal, rate_value, rate_prev, rate_change_pct,
       CAST(max(rate_date) OVER () - rate_date AS INTEGER) AS days_behind,
       char_code IN ('USD', 'EUR', 'CNY') AS on_watchlist
FROM ({{daily_moves}})
QUALIFY rate_date = max(rate_date) OVER (PARTITION BY char_code)
