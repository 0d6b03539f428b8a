SELECT csp, bu_id, horizon, (last_month + to_months(horizon))::DATE AS month
FROM (SELECT *, unnest(generate_series(1, 12))::INT AS horizon FROM {{shared/rolled_up_spans}})
