SELECT char_code, rate_date, log_return FROM ({{log_returns}}) WHERE abs(log_return) <= 0.5
