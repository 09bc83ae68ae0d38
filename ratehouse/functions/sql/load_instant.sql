-- load_dttm as an instant if it is ISO 8601 text with a zone within 18 hours of UTC, and otherwise null.
CASE
    WHEN NOT starts_with(load_dttm, '0000') AND regexp_full_match(
        load_dttm, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))'
    )
    THEN TRY_CAST(load_dttm AS TIMESTAMPTZ)
END
