-- Every contract row with each of its operator shares, or once without.
WITH shares AS (
  SELECT a.ufuga_id,
         coalesce(a.operador_id, m.operador_id, 0) AS operador_id,
         CASE WHEN a.operador_id IS NOT NULL THEN a.porcentaje_qt ELSE m.porcentaje_qt END AS porcentaje_qt,
         coalesce(a.ute_id, 0) AS ute_id,
         CASE WHEN a.ute_id IS NOT NULL THEN a.porcentaje_qt END AS porcentaje_ute_qt,
         a.mediospp_sn,
         CAST(CAST(coalesce(a.porcentaje_qt, 100) AS DECIMAL(18,8)) * coalesce(m.porcentaje_qt, 100) / 10000
              AS DECIMAL(15,12)) AS w
  FROM venture_members m LEFT JOIN assignments a ON a.ute_id = m.ute_id
)
SELECT c.ufuga_id, c.ugact_id, c.unfac_id, c.desde_dt, c.hasta_dt,
       s.operador_id, s.porcentaje_qt, s.ute_id, s.porcentaje_ute_qt, s.mediospp_sn, s.w
FROM contracts c LEFT JOIN shares s ON s.ufuga_id = c.ufuga_id
