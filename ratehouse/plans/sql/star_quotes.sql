SELECT date_key, full_date AS rate_date, char_code, name, nominal, rate_value, load_dttm
FROM fact_rates JOIN dim_date USING (date_key) JOIN dim_currency USING (currency_key)
