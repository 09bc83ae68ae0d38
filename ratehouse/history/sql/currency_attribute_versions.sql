WITH combinations AS (
    SELECT char_code, min(rate_date) AS first_date, num_code, nominal, name, max(rate_date) AS last_date,
           count(*) AS quotes
    FROM stage_rates
    GROUP BY ALL
)
SELECT *, min(first_date) OVER code AS code_first_date, CAST(count(*) OVER code AS INTEGER) AS versions,
       row_number() OVER (code ORDER BY last_date DESC) = 1 AS is_current
FROM combinations
WINDOW code AS (PARTITION BY char_code)
