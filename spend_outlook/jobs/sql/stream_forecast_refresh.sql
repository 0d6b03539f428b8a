SELECT * FROM {{spend_forecast}}
