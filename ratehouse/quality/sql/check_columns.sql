SELECT rate_date, char_code, load_dttm, reasons FROM ({{judged_export}}) WHERE reasons <> ''
