WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY char_code ORDER BY rate_date) AS n FROM ({{clean_returns}})
),
-- The recurrence unrolled: the first square weighs 1, later ones 0.06, and all fade by 0.94 a step.
smoothed AS (
    SELECT *, sqrt(pow(0.94, n) * sum(CASE n WHEN 1 THEN 1 ELSE 0.06 END * log_return * log_return / pow(0.94, n))
                  OVER (PARTITION BY char_code ORDER BY n)) AS volatility
    FROM numbered
)
SELECT rate_date, char_code, volatility,
       n > 20 AND abs(log_return) > 4 * lag(volatility) OVER (PARTITION BY char_code ORDER BY n) AS is_shock
FROM smoothed
