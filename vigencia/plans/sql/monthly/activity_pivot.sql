-- Inhabitants of activities 1 and 2 side by side per month and unit.
SELECT period_start, unadm_id,
       CAST(sum(pobdc_qt) FILTER (WHERE activ_id = 1) AS DECIMAL(38,16)) AS activ_1,
       CAST(sum(pobdc_qt) FILTER (WHERE activ_id = 2) AS DECIMAL(38,16)) AS activ_2,
       CAST(sum(pobdc_qt) AS DECIMAL(38,16)) AS total
FROM monthly_report WHERE activ_id IN (1, 2) GROUP BY period_start, unadm_id
