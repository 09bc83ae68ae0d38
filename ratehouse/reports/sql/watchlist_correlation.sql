WITH series AS ({{clean_returns}})
SELECT q.char_code, base.char_code AS base_code, CAST(date_trunc('quarter', rate_date) AS DATE) AS quarter_start,
       CAST(count(*) AS INTEGER) AS pairs,
       CASE WHEN count(DISTINCT q.log_return) > 1 AND count(DISTINCT base.log_return) > 1
           THEN corr(q.log_return, base.log_return) END AS correlation,
       CASE WHEN count(DISTINCT base.log_return) > 1 THEN regr_slope(q.log_return, base.log_return) END AS beta
FROM series q JOIN series base USING (rate_date)
WHERE base.char_code IN ('USD', 'EUR', 'CNY') AND base.char_code <> q.char_code
GROUP BY ALL
HAVING count(*) >= 20
