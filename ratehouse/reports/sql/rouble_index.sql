WITH days AS (
    SELECT rate_date, count(*) AS currencies, exp(avg(log_return)) AS day_factor
    FROM ({{clean_returns}})
    GROUP BY rate_date
)
SELECT *, 100 * product(day_factor) OVER (ORDER BY rate_date) AS index_level FROM days
