WITH latest AS (
    SELECT *, min(rate_date) OVER (PARTITION BY char_code) AS first_date
    FROM stage_rates
    QUALIFY rate_date = max(rate_date) OVER (PARTITION BY char_code)
)
SELECT * FROM dim_currency ANTI JOIN latest USING (char_code)
UNION ALL
SELECT currency_key, char_code, l.num_code, l.nominal, l.name, is_active, valid_from, valid_to
FROM dim_currency JOIN latest l USING (char_code)
UNION ALL
SELECT (SELECT coalesce(max(currency_key), 0) FROM dim_currency) + row_number() OVER (ORDER BY char_code),
       char_code, num_code, nominal, name, true, first_date, NULL
FROM latest ANTI JOIN dim_currency USING (char_code)
