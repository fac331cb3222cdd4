-- Layout B start time (fraction of a day) as seconds of day, halves to even, and broadcast minute.
WITH s AS (
  SELECT row_id,
         CASE WHEN h_debut IS NULL OR isnan(h_debut) THEN NULL
              ELSE CAST(least(greatest(round_even(h_debut * 86400, 0), 0), 86399) AS INTEGER) END AS air_seconds
  FROM airing_log_b
)
SELECT row_id, air_seconds,
       CAST(CASE WHEN air_seconds // 60 < 360 THEN air_seconds // 60 + 1440 ELSE air_seconds // 60 END AS INTEGER)
         AS air_minute
FROM s
