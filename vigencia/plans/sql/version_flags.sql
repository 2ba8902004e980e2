-- Each row's version replaced by whether it equals the table-wide maximum.
SELECT e.uftrg_id,
       CAST(CASE WHEN e.versi_id IS NULL OR m.mx IS NULL THEN NULL
                 WHEN e.versi_id = m.mx THEN 1 ELSE 0 END AS INTEGER) AS versi_id,
       e.pobin_qt, e.pobla_qt, e.desde_dt, e.hasta_dt, e.carga_ts
FROM population e, (SELECT max(versi_id) AS mx FROM population WHERE uftrg_id IS NOT NULL) m
