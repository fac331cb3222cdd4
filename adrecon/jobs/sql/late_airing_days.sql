-- Air days of each log that received rows two or more days after air.
WITH r AS (
  SELECT 'A' AS layout, datep AS date, received_at FROM airing_log_a WHERE datep IS NOT NULL
  UNION ALL
  SELECT 'B' AS layout, date, received_at FROM airing_log_b WHERE date IS NOT NULL
)
SELECT layout, date, count(*) AS n_rows,
       CAST(sum(CASE WHEN CAST(received_at AS DATE) - date >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       min(received_at) FILTER (WHERE CAST(received_at AS DATE) - date >= 2) AS first_late_at
FROM r GROUP BY layout, date
HAVING sum(CASE WHEN CAST(received_at AS DATE) - date >= 2 THEN 1 ELSE 0 END) > 0
