-- Assignment rows naming no venture with members.
SELECT a.ufuga_id, a.ute_id, a.operador_id, a.porcentaje_qt, a.desde_dt, a.hasta_dt,
       CASE WHEN a.ute_id IS NULL AND a.operador_id IS NOT NULL THEN 'direct'
            WHEN a.ute_id IS NULL AND a.operador_id IS NULL THEN 'empty'
            ELSE 'no_members' END AS kind
FROM assignments a
WHERE a.ute_id IS NULL OR NOT EXISTS (SELECT 1 FROM venture_members m WHERE m.ute_id = a.ute_id)
