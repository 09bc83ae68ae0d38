WITH trials AS (
    SELECT CAST(date_trunc('month', rate_date) AS DATE) AS month_start, char_code, abs(rate_change_pct) AS size,
           CAST(unnest([0.01, 0.02, 0.05, 0.10, 2.00]) AS DECIMAL(4, 2)) AS threshold
    FROM ({{daily_moves}})
)
SELECT month_start, threshold, count(size) AS moves,
       count(*) FILTER (size >= threshold) AS alerts,
       count(DISTINCT char_code) FILTER (size >= threshold) AS currencies,
       count(*) FILTER (size >= threshold AND char_code IN ('USD', 'EUR', 'CNY')) AS watchlist_alerts
FROM trials
GROUP BY ALL
