SELECT csp, fo_business_unit_id, year_month, standard.spend AS standard_spend, idle.spend AS idle_spend
FROM {{output_rows}} standard JOIN {{shared/idle_output_rows}} idle USING (csp, fo_business_unit_id, year_month)
WHERE standard.spend <> idle.spend
