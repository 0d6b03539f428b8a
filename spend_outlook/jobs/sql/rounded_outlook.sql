SELECT *, round_even(round(spend, 6) * 100, 0) / 100 AS rounded_spend FROM {{outlook}}
