-- Needs `totals` and `method`. The routed series in the layout of the published table.
SELECT csp, bu_id AS fo_business_unit_id, strftime(month, '%Y%m') AS year_month,
       round_even(round(spend, 6) * 100, 0) / 100 AS spend, is_forecast AS forecast_flag
FROM {{shared/route}}
