-- Contract rows with the three validity rules for July 2017.
SELECT ufuga_id, ugact_id, unfac_id, desde_dt, hasta_dt,
       coalesce(desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31', false) AS starts_in,
       coalesce(desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31'
                OR (desde_dt <= DATE '2017-07-01' AND (hasta_dt >= DATE '2017-07-01' OR hasta_dt IS NULL)), false) AS active,
       coalesce(desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31'
                OR (desde_dt < DATE '2017-07-01' AND (hasta_dt > DATE '2017-07-01' OR hasta_dt IS NULL)), false) AS strict
FROM contracts
