-- All steps of the guarded forecast of each long own series.
WITH method AS {{shared/standard_method}}, series AS {{shared/long_own_series}}
SELECT * FROM {{shared/guard}}
