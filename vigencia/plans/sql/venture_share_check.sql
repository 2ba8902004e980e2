-- Ventures whose member shares, NULL as 100, do not add up to 100.
SELECT ute_id, count(*) AS n_members, count(*) FILTER (WHERE porcentaje_qt IS NULL) AS null_shares,
       CAST(sum(coalesce(porcentaje_qt, 100)) AS DECIMAL(17,4)) AS share_sum
FROM venture_members WHERE ute_id IS NOT NULL
GROUP BY ute_id HAVING sum(coalesce(porcentaje_qt, 100)) <> 100
