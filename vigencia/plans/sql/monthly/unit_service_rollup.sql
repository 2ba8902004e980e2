-- Monthly sums at four levels: unit/activity/type, unit/activity, unit, month.
SELECT period_start, 3 AS level, unadm_id, activ_id, tprec_id,
       CAST(sum(pobdc_qt) AS DECIMAL(38,16)) AS pobdc_qt, CAST(sum(pobgc_qt) AS DECIMAL(38,16)) AS pobgc_qt
FROM monthly_report GROUP BY period_start, unadm_id, activ_id, tprec_id
UNION ALL
SELECT period_start, 2, unadm_id, activ_id, NULL, CAST(sum(pobdc_qt) AS DECIMAL(38,16)), CAST(sum(pobgc_qt) AS DECIMAL(38,16))
FROM monthly_report GROUP BY period_start, unadm_id, activ_id
UNION ALL
SELECT period_start, 1, unadm_id, NULL, NULL, CAST(sum(pobdc_qt) AS DECIMAL(38,16)), CAST(sum(pobgc_qt) AS DECIMAL(38,16))
FROM monthly_report GROUP BY period_start, unadm_id
UNION ALL
SELECT period_start, 0, NULL, NULL, NULL, CAST(sum(pobdc_qt) AS DECIMAL(38,16)), CAST(sum(pobgc_qt) AS DECIMAL(38,16))
FROM monthly_report GROUP BY period_start
