WITH pairs AS (
    SELECT rate_date, r.load_dttm AS raw_time, s.load_dttm AS stage_time,
           (r.num_code, r.nominal, r.name, r.value) IS DISTINCT FROM (s.num_code, s.nominal, s.name, s.value) AS differs
    FROM raw_rates r FULL JOIN stage_rates s USING (rate_date, char_code)
)
SELECT rate_date, count(raw_time) AS raw_rows, count(stage_time) AS stage_rows,
       count(*) FILTER (stage_time IS NULL) AS only_raw,
       count(*) FILTER (raw_time IS NULL) AS only_stage,
       count(*) FILTER (differs AND raw_time IS NOT NULL AND stage_time IS NOT NULL) AS content_differs,
       count(*) FILTER (NOT differs AND raw_time <> stage_time) AS only_time_differs,
       min(raw_time) FILTER (differs) AS oldest_pending,
       only_raw + only_stage + content_differs + only_time_differs = 0 AS in_sync
FROM pairs
GROUP BY rate_date
