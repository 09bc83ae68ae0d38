WITH rates AS (SELECT *, CAST(round(value, 4) AS DECIMAL(18, 4)) AS rate_value FROM stage_rates)
{{moves_of_rates}}
