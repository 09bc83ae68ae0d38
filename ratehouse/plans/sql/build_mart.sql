WITH rates AS ({{star_quotes}})
SELECT date_key, rate_date AS full_date, char_code, name AS currency_name, nominal,
       rate_value, rate_prev, rate_change_abs, rate_change_pct, load_dttm
FROM ({{moves_of_rates}})
