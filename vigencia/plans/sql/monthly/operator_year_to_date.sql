-- Running year-to-date inhabitants per operator.
WITH m AS (SELECT operador_id, period_start, CAST(sum(pobdc_qt) AS DECIMAL(38,16)) AS q
           FROM monthly_report GROUP BY operador_id, period_start)
SELECT operador_id, period_start, q AS month_qt,
       CAST(sum(q) OVER (PARTITION BY operador_id, year(period_start) ORDER BY period_start
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,16)) AS ytd_qt
FROM m
