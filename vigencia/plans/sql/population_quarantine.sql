-- Every fact row with the first reason it is unfit for reporting.
SELECT p.*,
       CASE WHEN p.uftrg_id IS NULL OR p.desde_dt IS NULL THEN 'null_key'
            WHEN p.versi_id IS NULL THEN 'null_version'
            WHEN p.pobin_qt IS NULL OR p.pobla_qt IS NULL THEN 'null_measure'
            WHEN p.pobin_qt < 0 OR p.pobla_qt < 0 THEN 'negative_measure'
            WHEN p.hasta_dt IS NULL THEN 'open_period'
            WHEN p.hasta_dt < p.desde_dt THEN 'inverted_period'
            WHEN NOT EXISTS (SELECT 1 FROM contract_services c WHERE c.uftrg_id = p.uftrg_id) THEN 'unknown_service'
       END AS reason
FROM population p
