WITH upserts AS (
    SELECT CAST(strftime(rate_date, '%Y%m%d') AS BIGINT) AS date_key, currency_key, rate_value,
           committed_at AS load_dttm
    FROM ({{last_storable_writes}}) JOIN dim_currency USING (char_code)
)
SELECT * FROM upserts
UNION ALL
SELECT * FROM fact_rates ANTI JOIN upserts USING (date_key, currency_key)
