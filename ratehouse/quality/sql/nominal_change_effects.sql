WITH changes AS (
    SELECT rate_date, char_code, lag(nominal) OVER code AS prev_nominal, nominal, rate_change_pct,
           CAST(value AS DECIMAL(19, 6)) * lag(nominal) OVER code AS rate_value,
           CAST(lag(value) OVER code AS DECIMAL(19, 6)) * nominal AS rate_prev,
           least(value, nominal, lag(value) OVER code, prev_nominal) > 0 AS has_prices
    FROM ({{daily_moves}})
    WINDOW code AS (PARTITION BY char_code ORDER BY rate_date)
    QUALIFY nominal <> prev_nominal
)
SELECT rate_date, char_code, prev_nominal, nominal, rate_change_pct,
       CASE WHEN has_prices THEN {{relative_change}} END AS unit_change,
       CASE
           WHEN abs(rate_change_pct) >= 0.02 AND abs(unit_change) < 0.02 THEN 'false_alert'
           WHEN abs(rate_change_pct) < 0.02 AND abs(unit_change) >= 0.02 THEN 'hidden_move'
           ELSE 'none'
       END AS effect
FROM changes
