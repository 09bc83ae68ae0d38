SELECT *, ln(unit_rate / lag(unit_rate) OVER (PARTITION BY char_code ORDER BY rate_date)) AS log_return
FROM ({{usable_quotes}})
