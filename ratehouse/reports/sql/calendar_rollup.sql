SELECT char_code, period_kind, CAST(date_trunc(period_kind, rate_date) AS DATE) AS period_start, count(*) AS quotes,
       avg(unit_rate) AS average_rate, avg(unit_rate) FILTER (isodow(rate_date) <= 5) AS weekday_average,
       last(unit_rate ORDER BY rate_date) AS closing_rate
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS period_kind FROM ({{usable_quotes}}))
GROUP BY ALL
