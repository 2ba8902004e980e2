-- Share routes and total weight per contract and operator.
WITH shares AS (
  SELECT a.ufuga_id, coalesce(a.operador_id, m.operador_id, 0) AS operador_id,
         CAST(CAST(coalesce(a.porcentaje_qt, 100) AS DECIMAL(18,8)) * coalesce(m.porcentaje_qt, 100) / 10000
              AS DECIMAL(15,12)) AS w
  FROM venture_members m LEFT JOIN assignments a ON a.ute_id = m.ute_id
)
SELECT ufuga_id, operador_id, count(*) AS n_routes, CAST(sum(w) AS DECIMAL(25,12)) AS total_w
FROM shares WHERE ufuga_id IS NOT NULL GROUP BY ufuga_id, operador_id
