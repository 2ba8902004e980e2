-- Child rows whose key finds no parent, per reference.
SELECT 'population.uftrg_id>contract_services' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE x.uftrg_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.uftrg_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contract_services y WHERE y.uftrg_id = x.uftrg_id)) AS orphans
FROM population x
UNION ALL
SELECT 'contract_services.ufuga_id>contracts' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE x.ufuga_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.ufuga_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contracts y WHERE y.ufuga_id = x.ufuga_id)) AS orphans
FROM contract_services x
UNION ALL
SELECT 'contract_services.muntr_id>municipal_services' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE x.muntr_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.muntr_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM municipal_services y WHERE y.muntr_id = x.muntr_id)) AS orphans
FROM contract_services x
UNION ALL
SELECT 'contract_periods.ufuga_id>contracts' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE x.ufuga_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.ufuga_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contracts y WHERE y.ufuga_id = x.ufuga_id)) AS orphans
FROM contract_periods x
UNION ALL
SELECT 'contracts.ugact_id>managed_activities' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE x.ugact_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.ugact_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM managed_activities y WHERE y.ugact_id = x.ugact_id)) AS orphans
FROM contracts x
UNION ALL
SELECT 'contracts.unfac_id>providers' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE x.unfac_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.unfac_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM providers y WHERE y.prove_id = x.unfac_id)) AS orphans
FROM contracts x
UNION ALL
SELECT 'coverage.ugact_id>managed_activities' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE x.ugact_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.ugact_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM managed_activities y WHERE y.ugact_id = x.ugact_id)) AS orphans
FROM coverage x
UNION ALL
SELECT 'coverage.elmun_id>municipalities' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE x.elmun_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.elmun_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM municipalities y WHERE y.elmun_id = x.elmun_id)) AS orphans
FROM coverage x
UNION ALL
SELECT 'municipal_services.elmun_id>municipalities' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE x.elmun_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.elmun_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM municipalities y WHERE y.elmun_id = x.elmun_id)) AS orphans
FROM municipal_services x
UNION ALL
SELECT 'billing_types.elmun_id>municipalities' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE x.elmun_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.elmun_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM municipalities y WHERE y.elmun_id = x.elmun_id)) AS orphans
FROM billing_types x
UNION ALL
SELECT 'assignments.ufuga_id>contracts' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE x.ufuga_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.ufuga_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contracts y WHERE y.ufuga_id = x.ufuga_id)) AS orphans
FROM assignments x
UNION ALL
SELECT 'assignments.ute_id>venture_members' AS reference, count(*) AS child_rows, count(*) FILTER (WHERE x.ute_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.ute_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM venture_members y WHERE y.ute_id = x.ute_id)) AS orphans
FROM assignments x
