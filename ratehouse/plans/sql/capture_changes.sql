SELECT rate_date, char_code,
       CASE WHEN s.value IS NULL THEN 'c' WHEN r.value IS NULL THEN 'd' ELSE 'u' END AS op,
       s.num_code AS old_num_code, s.nominal AS old_nominal, s.name AS old_name, s.value AS old_value,
       s.load_dttm AS old_load_dttm,
       r.num_code AS new_num_code, r.nominal AS new_nominal, r.name AS new_name, r.value AS new_value,
       r.load_dttm AS new_load_dttm
FROM stage_rates s FULL JOIN raw_rates r USING (rate_date, char_code)
WHERE (s.num_code, s.nominal, s.name, s.value, s.load_dttm)
    IS DISTINCT FROM (r.num_code, r.nominal, r.name, r.value, r.load_dttm)
