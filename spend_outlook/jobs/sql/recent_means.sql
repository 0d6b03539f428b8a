SELECT csp, bu_id, recent_mean FROM {{recent_trend}}
