SELECT csp, bu_id, month, y AS spend, predicted AS expected, sigma,
       CASE WHEN y > predicted THEN 'above' ELSE 'below' END AS direction
FROM {{shared/own_steps}}
WHERE abs(y - predicted) > 3 * sigma + 0.01
