WITH usable AS ({{usable_quotes}})
SELECT q.rate_date, q.char_code, q.unit_rate,
       q.unit_rate / w.unit_rate AS growth_7d, q.unit_rate / m.unit_rate AS growth_30d,
       q.unit_rate / y.unit_rate AS growth_365d, q.unit_rate / e.unit_rate AS growth_ytd
FROM usable q
ASOF LEFT JOIN usable w ON w.char_code = q.char_code AND w.rate_date <= q.rate_date - 7
ASOF LEFT JOIN usable m ON m.char_code = q.char_code AND m.rate_date <= q.rate_date - 30
ASOF LEFT JOIN usable y ON y.char_code = q.char_code AND y.rate_date <= q.rate_date - 365
ASOF LEFT JOIN usable e ON e.char_code = q.char_code AND e.rate_date < make_date(year(q.rate_date), 1, 1)
