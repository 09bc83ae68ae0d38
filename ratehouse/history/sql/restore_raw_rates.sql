WITH changes AS ({{distinct_changes}}),
last_events AS (
    SELECT *, after_row.load_dttm AS load_dttm
    FROM changes
    WHERE (is_write OR op = 'd')
        AND epoch_us(committed_at) <= (SELECT max(epoch_us(committed_at)) FROM changes) - 86400000000
    QUALIFY seq = max(seq) OVER (PARTITION BY rate_date, char_code)
)
SELECT rate_date, char_code, after_row.num_code AS num_code, after_row.nominal AS nominal, after_row.name AS name,
       new_value AS value, {{load_instant}} AS load_dttm, seq
FROM last_events
WHERE op <> 'd'
