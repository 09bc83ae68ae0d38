WITH paused AS (
    SELECT *, epoch_us(committed_at) - lag(epoch_us(committed_at))
                  OVER (PARTITION BY char_code ORDER BY committed_at, seq) > 30 * 60 * 1000000 AS starts
    FROM ({{distinct_changes}})
    WHERE op = 'u'
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY char_code ORDER BY committed_at, seq) AS burst FROM paused
)
SELECT char_code, min(committed_at) AS first_at, max(committed_at) AS last_at, count(*) AS updates,
       min(rate_date) AS oldest_date, max(rate_date) AS newest_date
FROM numbered
GROUP BY char_code, burst
