-- Dense rank of municipalities by inhabitants within unit and month.
WITH t AS (SELECT period_start, unadm_id, elmun_id, CAST(sum(pobdc_qt) AS DECIMAL(38,16)) AS total
           FROM monthly_report GROUP BY period_start, unadm_id, elmun_id)
SELECT period_start, unadm_id, elmun_id, total,
       CAST(dense_rank() OVER (PARTITION BY period_start, unadm_id ORDER BY total DESC) AS INTEGER) AS rnk
FROM t
