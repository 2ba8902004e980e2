-- Distinct providers whose exemption spell is active in July 2017.
SELECT DISTINCT prove_id, prove_nm, exento_desde_dt, exento_hasta_dt FROM providers
WHERE exento_desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31'
   OR (exento_desde_dt <= DATE '2017-07-01' AND (exento_hasta_dt >= DATE '2017-07-01' OR exento_hasta_dt IS NULL))
