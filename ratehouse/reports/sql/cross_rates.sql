WITH usable AS ({{usable_quotes}})
SELECT rate_date, q.char_code, base.char_code AS base_code, q.unit_rate / base.unit_rate AS cross_rate
FROM usable q JOIN usable base USING (rate_date)
WHERE base.char_code IN ('USD', 'EUR', 'CNY') AND base.char_code <> q.char_code
