SELECT char_code,
       count(s.value) AS stage_quotes,
       count(w.rate_value) AS warehouse_quotes,
       max(s.rate_date) AS stage_last_date,
       max(w.rate_date) AS warehouse_last_date,
       count(*) FILTER (w.rate_value IS NULL) AS not_loaded,
       count(*) FILTER (s.value IS NULL) AS not_in_stage,
       count(*) FILTER (round(s.value, 4) <> w.rate_value) AS differing
FROM stage_rates s FULL JOIN ({{star_quotes}}) w USING (char_code, rate_date)
GROUP BY ALL
