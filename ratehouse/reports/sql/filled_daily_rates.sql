WITH usable AS ({{usable_quotes}}),
spans AS (
    SELECT char_code, min(rate_date) AS first_date, (SELECT max(rate_date) FROM stage_rates) AS last_date
    FROM usable
    GROUP BY char_code
),
calendar AS (
    SELECT char_code, first_date + CAST(unnest(range(last_date - first_date + 1)) AS INTEGER) AS calendar_date
    FROM spans
)
SELECT c.char_code, calendar_date, rate_date AS quote_date, nominal, value,
       CAST(calendar_date - rate_date AS INTEGER) AS age_days
FROM calendar c ASOF JOIN usable q ON q.char_code = c.char_code AND rate_date <= calendar_date
