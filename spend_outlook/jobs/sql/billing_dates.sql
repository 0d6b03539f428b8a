SELECT charge_id, month, month_start FROM {{shared/dated_charges}}
