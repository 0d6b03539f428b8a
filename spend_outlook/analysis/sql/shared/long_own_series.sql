-- The own series with at least six observed months.
SELECT * FROM {{shared/own_series}} WHERE observed >= 6
