-- Each change of the rates table once, with its values at six places where they fit.
SELECT DISTINCT *,
       op IN ('r', 'c', 'u') AND after_row IS NOT NULL AS is_write,
       TRY_CAST(CAST(before_row.value AS VARCHAR) AS DECIMAL(18, 6)) AS old_value,
       TRY_CAST(CAST(after_row.value AS VARCHAR) AS DECIMAL(18, 6)) AS new_value
FROM ({{delivered_changes}})
