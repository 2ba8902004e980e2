-- Dimension keys with several rows active in July 2017.
SELECT 'contract_services' AS table_name, CAST(uftrg_id AS VARCHAR) AS key_value, count(*) AS active_rows FROM contract_services
WHERE (desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31' OR (desde_dt <= DATE '2017-07-01' AND (hasta_dt >= DATE '2017-07-01' OR hasta_dt IS NULL))) AND uftrg_id IS NOT NULL
GROUP BY uftrg_id HAVING count(*) >= 2
UNION ALL
SELECT 'contracts' AS table_name, CAST(ufuga_id AS VARCHAR) AS key_value, count(*) AS active_rows FROM contracts
WHERE (desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31' OR (desde_dt <= DATE '2017-07-01' AND (hasta_dt >= DATE '2017-07-01' OR hasta_dt IS NULL))) AND ufuga_id IS NOT NULL
GROUP BY ufuga_id HAVING count(*) >= 2
UNION ALL
SELECT 'managed_activities' AS table_name, CAST(ugact_id AS VARCHAR) AS key_value, count(*) AS active_rows FROM managed_activities
WHERE (desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31' OR (desde_dt <= DATE '2017-07-01' AND (hasta_dt >= DATE '2017-07-01' OR hasta_dt IS NULL))) AND ugact_id IS NOT NULL
GROUP BY ugact_id HAVING count(*) >= 2
UNION ALL
SELECT 'coverage' AS table_name, CAST(ugact_id AS VARCHAR) || '|' || CAST(elmun_id AS VARCHAR) AS key_value, count(*) AS active_rows FROM coverage
WHERE (desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31' OR (desde_dt <= DATE '2017-07-01' AND (hasta_dt >= DATE '2017-07-01' OR hasta_dt IS NULL))) AND ugact_id IS NOT NULL AND elmun_id IS NOT NULL
GROUP BY ugact_id, elmun_id HAVING count(*) >= 2
UNION ALL
SELECT 'municipal_services' AS table_name, CAST(muntr_id AS VARCHAR) AS key_value, count(*) AS active_rows FROM municipal_services
WHERE (desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31' OR (desde_dt <= DATE '2017-07-01' AND (hasta_dt >= DATE '2017-07-01' OR hasta_dt IS NULL))) AND muntr_id IS NOT NULL
GROUP BY muntr_id HAVING count(*) >= 2
UNION ALL
SELECT 'municipalities' AS table_name, CAST(elmun_id AS VARCHAR) AS key_value, count(*) AS active_rows FROM municipalities
WHERE (desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31' OR (desde_dt <= DATE '2017-07-01' AND (hasta_dt >= DATE '2017-07-01' OR hasta_dt IS NULL))) AND elmun_id IS NOT NULL
GROUP BY elmun_id HAVING count(*) >= 2
UNION ALL
SELECT 'billing_types' AS table_name, CAST(elmun_id AS VARCHAR) AS key_value, count(*) AS active_rows FROM billing_types
WHERE (desde_dt BETWEEN DATE '2017-07-01' AND DATE '2017-07-31' OR (desde_dt <= DATE '2017-07-01' AND (hasta_dt >= DATE '2017-07-01' OR hasta_dt IS NULL))) AND elmun_id IS NOT NULL
GROUP BY elmun_id HAVING count(*) >= 2
