-- Served population and municipalities per month and typologies.
SELECT period_start, tpent_id, tpgfa_id, CAST(sum(pobgc_qt) AS DECIMAL(38,16)) AS pobgc_qt,
       count(DISTINCT elmun_id) AS n_municipalities
FROM monthly_report GROUP BY period_start, tpent_id, tpgfa_id
