SELECT *, strftime(month, '%Y%m') AS year_month FROM {{horizon_months}}
