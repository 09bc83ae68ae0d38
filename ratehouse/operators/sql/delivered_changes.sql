SELECT * FROM rate_changes WHERE source_schema = 'fx' AND source_table = 'daily_rates_raw'
