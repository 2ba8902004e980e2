-- Rows carrying the highest version of their (uftrg_id, desde_dt).
SELECT e.* FROM population e
WHERE e.uftrg_id IS NOT NULL AND e.desde_dt IS NOT NULL AND e.versi_id IS NOT NULL
  AND e.versi_id = (SELECT max(p2.versi_id) FROM population p2
                    WHERE p2.uftrg_id = e.uftrg_id AND p2.desde_dt = e.desde_dt)
