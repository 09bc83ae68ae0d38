WITH paired AS (
    SELECT *, lag(rate_date) OVER code AS prev_date, lag(nominal) OVER code AS prev_nominal,
           CAST(value AS DECIMAL(19, 6)) * lag(nominal) OVER code AS rate_value,
           CAST(lag(value) OVER code AS DECIMAL(19, 6)) * nominal AS rate_prev,
           CAST(CAST(value AS DECIMAL(19, 6)) * 20000000000 AS HUGEINT) // nominal AS half_steps
    FROM ({{usable_quotes}})
    WINDOW code AS (PARTITION BY char_code ORDER BY rate_date)
)
SELECT rate_date, char_code, nominal,
       CAST(CAST((half_steps + 1) // 2 AS DECIMAL(23, 0)) * 0.0000000001 AS DECIMAL(22, 10)) AS unit_rate,
       prev_date, {{relative_change}} AS unit_change, coalesce(nominal <> prev_nominal, false) AS nominal_changed
FROM paired
