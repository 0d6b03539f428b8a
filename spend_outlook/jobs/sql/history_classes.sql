SELECT *, observed_months >= 6 AS is_long_history FROM {{observed_month_counts}}
