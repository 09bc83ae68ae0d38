WITH moves AS (
    SELECT rate_date, char_code, ln((value / nominal) / lag(value / nominal) OVER code) AS change
    FROM stage_rates
    WHERE value > 0 AND nominal > 0
    WINDOW code AS (PARTITION BY char_code ORDER BY rate_date)
    QUALIFY abs(change) <= 0.5 AND CAST(value AS DECIMAL(19, 6)) * lag(nominal) OVER code
                                   <> CAST(lag(value) OVER code AS DECIMAL(19, 6)) * nominal
),
windows AS (
    SELECT *, list_sort(list(change) OVER earlier) AS past, CAST(ceil(count(*) OVER earlier / 20) AS INTEGER) AS tail
    FROM moves
    WINDOW earlier AS (PARTITION BY char_code ORDER BY rate_date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)
)
SELECT rate_date, char_code, CAST(len(past) AS INTEGER) AS observations, -past[tail] AS value_at_risk,
       -list_avg(past[1:tail]) AS expected_shortfall, -change AS loss, past[tail] - change > 1e-12 AS breach
FROM windows
WHERE len(past) >= 30
