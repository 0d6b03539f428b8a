SELECT csp, bu_id, mean_change FROM {{recent_trend}}
