SELECT * FROM dim_date
UNION ALL
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT), d, CAST(year(d) AS INTEGER), CAST(quarter(d) AS INTEGER),
       CAST(month(d) AS INTEGER), monthname(d), CAST(day(d) AS INTEGER), CAST(isodow(d) AS INTEGER), dayname(d),
       isodow(d) > 5
FROM (SELECT rate_date AS d FROM stage_rates EXCEPT SELECT full_date FROM dim_date)
