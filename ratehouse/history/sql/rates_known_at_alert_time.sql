WITH events AS (
    SELECT rate_date, char_code, seq, CASE WHEN op <> 'd' THEN after_row.value END AS value,
           make_timestamp(epoch_us(committed_at)) <= rate_date + INTERVAL 31 HOURS AS in_time
    FROM ({{distinct_changes}})
)
SELECT rate_date, char_code, max(seq) FILTER (in_time) AS known_seq,
       last(value ORDER BY seq) FILTER (in_time) AS known_value,
       last(value ORDER BY seq) AS final_value,
       count(*) FILTER (NOT in_time) AS later_changes,
       known_value IS DISTINCT FROM final_value AS differs
FROM events
GROUP BY rate_date, char_code
