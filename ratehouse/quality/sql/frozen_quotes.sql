WITH runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY char_code ORDER BY rate_date)
               - row_number() OVER (PARTITION BY char_code, value, nominal ORDER BY rate_date) AS run,
           rate_date = max(rate_date) OVER (PARTITION BY char_code) AS is_latest
    FROM stage_rates
)
SELECT char_code, min(rate_date) AS first_date, max(rate_date) AS last_date, CAST(count(*) AS INTEGER) AS quotes,
       value, nominal, bool_or(is_latest) AS is_ongoing
FROM runs
GROUP BY char_code, value, nominal, run
HAVING count(*) >= 5
