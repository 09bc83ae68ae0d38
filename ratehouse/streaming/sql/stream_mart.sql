WITH rates AS ({{last_storable_writes}})
SELECT rate_date AS full_date, char_code, rate_value, rate_prev, rate_change_abs, rate_change_pct
FROM ({{moves_of_rates}})
