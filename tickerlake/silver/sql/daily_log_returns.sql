SELECT * FROM {{bar_log_returns}} WHERE log_return IS NOT NULL
