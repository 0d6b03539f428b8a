SELECT csp, bu_id, month, monthly_spent FROM {{monthly_spend}} WHERE bu_id IN {{shared/total_units}}
