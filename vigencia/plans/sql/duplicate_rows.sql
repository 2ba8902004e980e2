-- Exact repeated rows per table.
SELECT 'population' AS table_name, (SELECT count(*) FROM population) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM population)) AS n_distinct,
       (SELECT count(*) FROM population) - (SELECT count(*) FROM (SELECT DISTINCT * FROM population)) AS repeated_rows,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM population GROUP BY uftrg_id, versi_id, pobin_qt, pobla_qt, desde_dt, hasta_dt, carga_ts)) AS max_copies
UNION ALL
SELECT 'contract_services' AS table_name, (SELECT count(*) FROM contract_services) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM contract_services)) AS n_distinct,
       (SELECT count(*) FROM contract_services) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contract_services)) AS repeated_rows,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM contract_services GROUP BY uftrg_id, ufuga_id, muntr_id, desde_dt, hasta_dt)) AS max_copies
UNION ALL
SELECT 'contracts' AS table_name, (SELECT count(*) FROM contracts) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM contracts)) AS n_distinct,
       (SELECT count(*) FROM contracts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contracts)) AS repeated_rows,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM contracts GROUP BY ufuga_id, ugact_id, unfac_id, desde_dt, hasta_dt)) AS max_copies
UNION ALL
SELECT 'contract_periods' AS table_name, (SELECT count(*) FROM contract_periods) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM contract_periods)) AS n_distinct,
       (SELECT count(*) FROM contract_periods) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contract_periods)) AS repeated_rows,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM contract_periods GROUP BY ufuga_id, desde_dt)) AS max_copies
UNION ALL
SELECT 'managed_activities' AS table_name, (SELECT count(*) FROM managed_activities) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM managed_activities)) AS n_distinct,
       (SELECT count(*) FROM managed_activities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM managed_activities)) AS repeated_rows,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM managed_activities GROUP BY ugact_id, uaact_id, unges_id, unadm_id, activ_id, comau_id, desde_dt, hasta_dt)) AS max_copies
UNION ALL
SELECT 'coverage' AS table_name, (SELECT count(*) FROM coverage) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM coverage)) AS n_distinct,
       (SELECT count(*) FROM coverage) - (SELECT count(*) FROM (SELECT DISTINCT * FROM coverage)) AS repeated_rows,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM coverage GROUP BY ugact_id, elmun_id, desde_dt, hasta_dt)) AS max_copies
UNION ALL
SELECT 'municipal_services' AS table_name, (SELECT count(*) FROM municipal_services) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM municipal_services)) AS n_distinct,
       (SELECT count(*) FROM municipal_services) - (SELECT count(*) FROM (SELECT DISTINCT * FROM municipal_services)) AS repeated_rows,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM municipal_services GROUP BY muntr_id, elmun_id, tprec_id, proce_id, desde_dt, hasta_dt)) AS max_copies
UNION ALL
SELECT 'municipalities' AS table_name, (SELECT count(*) FROM municipalities) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM municipalities)) AS n_distinct,
       (SELECT count(*) FROM municipalities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM municipalities)) AS repeated_rows,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM municipalities GROUP BY elmun_id, elmun_nm, tpent_id, desde_dt, hasta_dt)) AS max_copies
UNION ALL
SELECT 'billing_types' AS table_name, (SELECT count(*) FROM billing_types) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM billing_types)) AS n_distinct,
       (SELECT count(*) FROM billing_types) - (SELECT count(*) FROM (SELECT DISTINCT * FROM billing_types)) AS repeated_rows,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM billing_types GROUP BY elmun_id, tpgfa_id, desde_dt, hasta_dt)) AS max_copies
UNION ALL
SELECT 'providers' AS table_name, (SELECT count(*) FROM providers) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM providers)) AS n_distinct,
       (SELECT count(*) FROM providers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM providers)) AS repeated_rows,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM providers GROUP BY prove_id, prove_nm, exento_desde_dt, exento_hasta_dt)) AS max_copies
UNION ALL
SELECT 'assignments' AS table_name, (SELECT count(*) FROM assignments) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM assignments)) AS n_distinct,
       (SELECT count(*) FROM assignments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM assignments)) AS repeated_rows,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM assignments GROUP BY ufuga_id, ute_id, operador_id, porcentaje_qt, mediospp_sn, desde_dt, hasta_dt)) AS max_copies
UNION ALL
SELECT 'venture_members' AS table_name, (SELECT count(*) FROM venture_members) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM venture_members)) AS n_distinct,
       (SELECT count(*) FROM venture_members) - (SELECT count(*) FROM (SELECT DISTINCT * FROM venture_members)) AS repeated_rows,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM venture_members GROUP BY ute_id, operador_id, porcentaje_qt)) AS max_copies
