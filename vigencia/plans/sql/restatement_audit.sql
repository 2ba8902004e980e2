-- Restatement profile per (uftrg_id, desde_dt).
SELECT p.uftrg_id, p.desde_dt, count(*) AS n_rows, count(DISTINCT p.versi_id) AS n_versions,
       min(p.versi_id) AS min_version, max(p.versi_id) AS max_version,
       min(p.carga_ts) AS first_load, max(p.carga_ts) AS last_load,
       CAST(sum(CASE WHEN p.versi_id = g.mx THEN 1 ELSE 0 END) AS BIGINT) AS top_rows
FROM population p
JOIN (SELECT uftrg_id, desde_dt, max(versi_id) AS mx FROM population
      WHERE uftrg_id IS NOT NULL AND desde_dt IS NOT NULL GROUP BY uftrg_id, desde_dt) g
  ON g.uftrg_id = p.uftrg_id AND g.desde_dt = p.desde_dt
GROUP BY p.uftrg_id, p.desde_dt
