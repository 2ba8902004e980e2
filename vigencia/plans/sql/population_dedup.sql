-- Distinct fact rows.
SELECT DISTINCT * FROM population
