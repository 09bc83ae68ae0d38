WITH bars AS (
    SELECT char_code, CAST(date_trunc('month', rate_date) AS DATE) AS month_start,
           first(rate_value ORDER BY rate_date) AS open_rate, max(rate_value) AS high_rate,
           min(rate_value) AS low_rate, last(rate_value ORDER BY rate_date) AS close_rate,
           first(rate_date ORDER BY rate_value DESC, rate_date) AS high_date,
           first(rate_date ORDER BY rate_value, rate_date) AS low_date, count(*) AS quotes
    FROM ({{star_quotes}})
    GROUP BY ALL
)
SELECT this.*, earlier.close_rate AS prev_close
FROM bars this
LEFT JOIN bars earlier
    ON earlier.char_code = this.char_code AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
