SELECT *, concat_ws(',',
    CASE WHEN char_code IS NULL THEN 'char_code:null' WHEN length(char_code) > 3 THEN 'char_code:too_long' END,
    CASE WHEN load_dttm IS NULL THEN 'load_dttm:null' WHEN {{load_instant}} IS NULL THEN 'load_dttm:unreadable' END,
    CASE WHEN name IS NULL THEN 'name:null' END,
    CASE WHEN nominal IS NULL THEN 'nominal:null' END,
    CASE WHEN length(num_code) > 3 THEN 'num_code:too_long' END,
    CASE
        WHEN rate_date IS NULL THEN 'rate_date:null'
        WHEN rate_date NOT BETWEEN -719162 AND 2932896 THEN 'rate_date:out_of_range'
    END,
    CASE WHEN value IS NULL THEN 'value:null' WHEN isnan(value) OR abs(value) >= 1e12 THEN 'value:out_of_range' END
) AS reasons
FROM stage_export
