SELECT csp, fo_business_unit_id, title, month_label, spend_label FROM {{shared/labelled_published}}
