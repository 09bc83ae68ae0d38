SELECT CAST(strftime(rate_date, '%Y%m%d') AS BIGINT) AS date_key, currency_key,
       CAST(round(value, 4) AS DECIMAL(18, 4)) AS rate_value, load_dttm
FROM stage_rates JOIN dim_currency USING (char_code)
