-- (rate_value - rate_prev) / rate_prev at six places, in integers because DuckDB divides decimals as doubles.
CAST(0.000001 * TRY_CAST(
    sign(rate_value - CAST(rate_prev AS DECIMAL(30, 6))) * sign(rate_prev) * ((
        CAST(abs(rate_value - CAST(rate_prev AS DECIMAL(30, 6))) * 1000000 AS HUGEINT) * 2000000
            // nullif(CAST(abs(CAST(rate_prev AS DECIMAL(30, 6))) * 1000000 AS HUGEINT), 0) + 1
    ) // 2)
AS DECIMAL(18, 0)) AS DECIMAL(18, 6))
