-- Each row of `rates` (char_code, rate_date, rate_value) with its move since the currency's previous row.
SELECT *,
       TRY_CAST(CAST(rate_value AS DECIMAL(20, 4)) - rate_prev AS DECIMAL(18, 4)) AS rate_change_abs,
       {{relative_change}} AS rate_change_pct
FROM (SELECT *, lag(rate_value) OVER (PARTITION BY char_code ORDER BY rate_date) AS rate_prev FROM rates)
