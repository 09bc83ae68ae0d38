SELECT * FROM ({{build_mart}})
QUALIFY full_date = max(full_date) OVER () AND char_code IN ('USD', 'EUR', 'CNY')
