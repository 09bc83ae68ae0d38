WITH series AS ({{log_returns}})
SELECT q.rate_date, q.char_code, CAST(count(*) AS INTEGER) AS quotes, avg(w.unit_rate) AS mean_rate,
       min(w.unit_rate) AS low_rate, max(w.unit_rate) AS high_rate, stddev_samp(w.log_return) AS volatility
FROM series q JOIN series w ON w.char_code = q.char_code AND w.rate_date BETWEEN q.rate_date - 29 AND q.rate_date
GROUP BY ALL
