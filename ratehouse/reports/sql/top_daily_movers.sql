SELECT rate_date, CASE WHEN rate_change_pct > 0 THEN 'up' ELSE 'down' END AS direction,
       CAST(row_number() OVER (
           PARTITION BY rate_date, sign(rate_change_pct) ORDER BY abs(rate_change_pct) DESC, char_code
       ) AS INTEGER) AS place,
       char_code, rate_value, rate_change_pct
FROM ({{daily_moves}})
WHERE rate_change_pct <> 0
QUALIFY place <= 5
