-- Rows starting in July 2017, before it, and with an end, per dated table.
SELECT 'population' AS table_name, count(*) AS n_rows,
       count(*) FILTER (WHERE desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31') AS starts_in,
       count(*) FILTER (WHERE desde_dt < DATE '2017-07-01') AS starts_before,
       count(hasta_dt) AS with_end FROM population
UNION ALL
SELECT 'contract_services' AS table_name, count(*) AS n_rows,
       count(*) FILTER (WHERE desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31') AS starts_in,
       count(*) FILTER (WHERE desde_dt < DATE '2017-07-01') AS starts_before,
       count(hasta_dt) AS with_end FROM contract_services
UNION ALL
SELECT 'contracts' AS table_name, count(*) AS n_rows,
       count(*) FILTER (WHERE desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31') AS starts_in,
       count(*) FILTER (WHERE desde_dt < DATE '2017-07-01') AS starts_before,
       count(hasta_dt) AS with_end FROM contracts
UNION ALL
SELECT 'managed_activities' AS table_name, count(*) AS n_rows,
       count(*) FILTER (WHERE desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31') AS starts_in,
       count(*) FILTER (WHERE desde_dt < DATE '2017-07-01') AS starts_before,
       count(hasta_dt) AS with_end FROM managed_activities
UNION ALL
SELECT 'coverage' AS table_name, count(*) AS n_rows,
       count(*) FILTER (WHERE desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31') AS starts_in,
       count(*) FILTER (WHERE desde_dt < DATE '2017-07-01') AS starts_before,
       count(hasta_dt) AS with_end FROM coverage
UNION ALL
SELECT 'municipal_services' AS table_name, count(*) AS n_rows,
       count(*) FILTER (WHERE desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31') AS starts_in,
       count(*) FILTER (WHERE desde_dt < DATE '2017-07-01') AS starts_before,
       count(hasta_dt) AS with_end FROM municipal_services
UNION ALL
SELECT 'municipalities' AS table_name, count(*) AS n_rows,
       count(*) FILTER (WHERE desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31') AS starts_in,
       count(*) FILTER (WHERE desde_dt < DATE '2017-07-01') AS starts_before,
       count(hasta_dt) AS with_end FROM municipalities
UNION ALL
SELECT 'billing_types' AS table_name, count(*) AS n_rows,
       count(*) FILTER (WHERE desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31') AS starts_in,
       count(*) FILTER (WHERE desde_dt < DATE '2017-07-01') AS starts_before,
       count(hasta_dt) AS with_end FROM billing_types
UNION ALL
SELECT 'assignments' AS table_name, count(*) AS n_rows,
       count(*) FILTER (WHERE desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31') AS starts_in,
       count(*) FILTER (WHERE desde_dt < DATE '2017-07-01') AS starts_before,
       count(hasta_dt) AS with_end FROM assignments
UNION ALL
SELECT 'contract_periods' AS table_name, count(*) AS n_rows,
       count(*) FILTER (WHERE desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31') AS starts_in,
       count(*) FILTER (WHERE desde_dt < DATE '2017-07-01') AS starts_before,
       CAST(NULL AS BIGINT) AS with_end FROM contract_periods
