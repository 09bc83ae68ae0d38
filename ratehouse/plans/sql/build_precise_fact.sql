SELECT date_key, currency_key, value AS rate_value, s.nominal, load_dttm
FROM stage_rates s
JOIN dim_currency USING (char_code)
JOIN dim_date ON date_key = CAST(strftime(rate_date, '%Y%m%d') AS BIGINT)
