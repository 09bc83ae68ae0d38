WITH caught_up AS ({{build_dim_currency}})
SELECT * FROM (
    WITH dim_currency AS (SELECT * FROM caught_up)
    SELECT * FROM ({{stream_fact_upserts}})
)
