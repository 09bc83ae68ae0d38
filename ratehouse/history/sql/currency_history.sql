WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY char_code ORDER BY rate_date)
                  - row_number() OVER (PARTITION BY char_code, num_code, nominal, name ORDER BY rate_date) AS run
    FROM stage_rates
),
periods AS (
    SELECT char_code, num_code, nominal, name, run, min(rate_date) AS valid_from, count(*) AS quotes
    FROM runs
    GROUP BY ALL
)
SELECT char_code, CAST(row_number() OVER code AS INTEGER) AS version, num_code, nominal, name, valid_from,
       lead(valid_from) OVER code - 1 AS valid_to, valid_to IS NULL AS is_current, quotes
FROM periods
WINDOW code AS (PARTITION BY char_code ORDER BY valid_from)
