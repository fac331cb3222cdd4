-- Reconciliation window of each log: first air date to the last, capped by yesterday.
SELECT 'A' AS layout, min(datep) AS date_min, least(max(datep), CAST(current_date - 1 AS DATE)) AS date_max
FROM airing_log_a HAVING min(datep) IS NOT NULL
UNION ALL
SELECT 'B' AS layout, min(date) AS date_min, least(max(date), CAST(current_date - 1 AS DATE)) AS date_max
FROM airing_log_b HAVING min(date) IS NOT NULL
