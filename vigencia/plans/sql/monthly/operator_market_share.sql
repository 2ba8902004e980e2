-- Each operator's share of inhabitants per collection type and month.
WITH t AS (SELECT period_start, tprec_id, operador_id, CAST(sum(pobdc_qt) AS DECIMAL(38,16)) AS total
           FROM monthly_report GROUP BY period_start, tprec_id, operador_id)
SELECT period_start, tprec_id, operador_id, total,
       CASE WHEN sum(total) OVER (PARTITION BY period_start, tprec_id) = 0 THEN NULL
            ELSE CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY period_start, tprec_id) AS DOUBLE) END AS share
FROM t
