-- Rows loaded more than 90 days after their period ended.
SELECT uftrg_id, desde_dt, hasta_dt, versi_id, carga_ts,
       CAST(CAST(carga_ts AS DATE) - hasta_dt AS INTEGER) AS lag_days
FROM population
WHERE hasta_dt IS NOT NULL AND carga_ts IS NOT NULL AND CAST(carga_ts AS DATE) - hasta_dt > 90
