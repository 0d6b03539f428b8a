SELECT * EXCLUDE (model) FROM {{outlook_by_model}} WHERE model = 'zero'
