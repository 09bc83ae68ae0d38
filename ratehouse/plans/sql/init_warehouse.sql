SELECT * FROM (VALUES
    ('raw_rates', false, 7, (SELECT count(*) FROM raw_rates)),
    ('stage_rates', true, 7, 0),
    ('landing', true, 7, 0),
    ('dim_date', true, 10, 0),
    ('dim_currency', false, 8, (SELECT count(*) FROM dim_currency)),
    ('fact_rates', true, 4, 0),
    ('fact_exchange_rate', true, 5, 0),
    ('mart', true, 10, 0),
    ('alert_log', true, 12, 0)
) AS described (table_name, created, column_count, row_count)
