-- Monthly totals of current facts.
WITH cur AS (
  SELECT e.* FROM population e
  WHERE e.uftrg_id IS NOT NULL AND e.desde_dt IS NOT NULL AND e.versi_id IS NOT NULL
    AND e.versi_id = (SELECT max(p2.versi_id) FROM population p2
                      WHERE p2.uftrg_id = e.uftrg_id AND p2.desde_dt = e.desde_dt)
)
SELECT CAST(date_trunc('month', desde_dt) AS DATE) AS month_start,
       count(DISTINCT (uftrg_id, desde_dt)) AS n_facts, count(*) AS n_rows,
       CAST(sum(pobin_qt) AS DECIMAL(38,4)) AS total_pobin, CAST(sum(pobla_qt) AS DECIMAL(38,4)) AS total_pobla
FROM cur GROUP BY 1
