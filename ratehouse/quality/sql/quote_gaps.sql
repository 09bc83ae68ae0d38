WITH spans AS (
    SELECT char_code, min(rate_date) AS first_date, (SELECT max(rate_date) FROM stage_rates) AS last_date
    FROM stage_rates
    GROUP BY char_code
),
expected AS (
    SELECT *, first_date + CAST(unnest(range(last_date - first_date + 1)) AS INTEGER) AS rate_date FROM spans
),
missing AS (
    SELECT *,
           rate_date - CAST(row_number() OVER (PARTITION BY char_code ORDER BY rate_date) AS INTEGER) AS stretch,
           rate_date NOT IN (SELECT rate_date FROM stage_rates) AS is_outage
    FROM expected ANTI JOIN stage_rates USING (char_code, rate_date)
)
SELECT char_code, min(rate_date) AS gap_start, max(rate_date) AS gap_end, CAST(count(*) AS INTEGER) AS missing_days,
       CAST(count(*) FILTER (is_outage) AS INTEGER) AS outage_days, bool_or(rate_date = last_date) AS is_open
FROM missing
GROUP BY char_code, stretch
