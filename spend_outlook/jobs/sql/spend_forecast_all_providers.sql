SELECT * FROM {{output_rows}}
