WITH ratios AS (
    SELECT rate_date, char_code, rate_change_pct AS ratio,
           quantile_disc(rate_change_pct, 0.5) OVER (PARTITION BY char_code) AS median_ratio
    FROM ({{daily_moves}})
    QUALIFY count(rate_change_pct) OVER (PARTITION BY char_code) >= 30
),
distances AS (
    SELECT *, CAST(abs(CAST(ratio AS DECIMAL(19, 6)) - median_ratio) AS DECIMAL(19, 6)) AS distance FROM ratios
)
SELECT rate_date, char_code, ratio, median_ratio,
       quantile_disc(distance, 0.5) OVER (PARTITION BY char_code) AS median_deviation
FROM distances
QUALIFY median_deviation > 0 AND distance > 20 * median_deviation
