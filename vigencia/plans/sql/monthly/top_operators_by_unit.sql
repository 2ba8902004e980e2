-- Operators ranked in the top three of their unit and month, ties kept.
WITH t AS (SELECT period_start, unadm_id, operador_id, CAST(sum(pobdc_qt) AS DECIMAL(38,16)) AS total
           FROM monthly_report GROUP BY period_start, unadm_id, operador_id),
r AS (SELECT t.*, CAST(1 + (SELECT count(*) FROM t u WHERE u.period_start = t.period_start
                             AND u.unadm_id IS NOT DISTINCT FROM t.unadm_id AND (u.total > t.total OR (t.total IS NULL AND u.total IS NOT NULL))) AS INTEGER) AS rnk
      FROM t)
SELECT * FROM r WHERE rnk <= 3
