SELECT seq, committed_at, rate_date, char_code, old_value, new_value, {{relative_change}} AS ratio
FROM (SELECT *, new_value AS rate_value, old_value AS rate_prev FROM ({{distinct_changes}}) WHERE op = 'u')
WHERE abs(ratio) >= 0.02
