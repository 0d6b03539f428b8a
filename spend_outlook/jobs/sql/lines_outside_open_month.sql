SELECT * FROM {{cost_lines}} WHERE month <> '202606'
