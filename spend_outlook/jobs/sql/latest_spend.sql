SELECT csp, bu_id, last_month, last_spend FROM {{recent_trend}}
