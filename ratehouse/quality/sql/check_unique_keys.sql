SELECT rate_date, char_code, count(*) AS row_count,
       count(DISTINCT (num_code, nominal, name, value, load_dttm)) AS versions,
       versions > 1 AS is_conflict
FROM stage_export
WHERE rate_date IS NOT NULL AND char_code IS NOT NULL
GROUP BY rate_date, char_code
HAVING count(*) > 1
