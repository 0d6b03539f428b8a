SELECT * EXCLUDE (cost_lost, status) FROM {{load_staged_charges}}
