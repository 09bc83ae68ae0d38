WITH writes AS (
    SELECT rate_date, char_code, committed_at, CASE WHEN op = 'r' THEN after_row.load_dttm END AS load_dttm
    FROM rate_changes
    WHERE source_schema = 'fx' AND source_table = 'daily_rates_raw' AND op IN ('r', 'c', 'u')
),
first_writes AS (
    SELECT rate_date, char_code, min(least(committed_at, {{load_instant}})) AS first_write FROM writes GROUP BY ALL
),
quotes AS (
    SELECT *, least(load_dttm, first_write) AS arrival, to_timestamp(epoch(rate_date + INTERVAL 31 HOURS)) AS due_at
    FROM raw_rates LEFT JOIN first_writes USING (rate_date, char_code)
)
SELECT rate_date, due_at, count(*) AS quotes, count(*) FILTER (arrival > due_at) AS late_quotes,
       count(*) FILTER (arrival > due_at AND char_code IN ('USD', 'EUR', 'CNY')) AS late_on_watchlist,
       count(*) FILTER (arrival <= due_at AND load_dttm > due_at) AS rewritten_later,
       min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM quotes
GROUP BY rate_date, due_at
