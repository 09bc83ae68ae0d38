WITH counts AS (
    SELECT CAST(date_trunc('month', make_timestamp(epoch_us(committed_at))) AS DATE) AS month_start, char_code,
           count(*) AS estimated_rows
    FROM ({{delivered_changes}})
    GROUP BY ALL
)
SELECT *, CAST(sum(estimated_rows) OVER (PARTITION BY month_start) AS BIGINT) AS month_rows
FROM counts
QUALIFY estimated_rows * 100 >= month_rows
