SELECT DATE '1970-01-01' + rate_date AS rate_date, char_code, num_code, nominal, name,
       CAST(CAST(value AS VARCHAR) AS DECIMAL(18, 6)) AS value,
       {{load_instant}} AS load_dttm
FROM ({{judged_export}})
WHERE reasons = ''
