SELECT *, CAST(CAST(value AS DECIMAL(30, 6)) * 1000000 AS BIGINT) / (nominal * 1e6) AS unit_rate
FROM stage_rates
WHERE value > 0 AND nominal > 0
