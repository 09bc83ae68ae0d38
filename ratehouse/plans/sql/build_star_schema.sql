SELECT date_key, currency_key, full_date, day_of_week, char_code, c.num_code, c.nominal, c.name, valid_from,
       CAST(round(value, 4) AS DECIMAL(18, 4)) AS rate_value, load_dttm
FROM stage_rates
JOIN ({{build_dim_currency}}) c USING (char_code)
JOIN ({{build_dim_date}}) d ON full_date = rate_date
