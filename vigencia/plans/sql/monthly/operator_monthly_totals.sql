-- Per month and operator: report rows and allocated population.
SELECT period_start, operador_id, count(*) AS n_rows,
       CAST(sum(pobdc_qt) AS DECIMAL(38,16)) AS pobdc_qt, CAST(sum(pobgc_qt) AS DECIMAL(38,16)) AS pobgc_qt
FROM monthly_report GROUP BY period_start, operador_id
