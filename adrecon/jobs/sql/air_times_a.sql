-- Layout A air-time text: earliest H:MM / HhMM time with hour <= 29, minute <= 59, as seconds and broadcast minute.
WITH p AS (
  SELECT row_id,
         list_zip(regexp_extract_all(heurep, '(\d{1,2})\s*[:hH]\s*(\d{2})', 1),
                  regexp_extract_all(heurep, '(\d{1,2})\s*[:hH]\s*(\d{2})', 2)) AS pairs
  FROM airing_log_a
), k AS (
  SELECT row_id,
         list_min(list_filter(
           list_transform(pairs, lambda x: CAST(struct_extract(x, 1) AS INTEGER) * 100
                                           + CAST(struct_extract(x, 2) AS INTEGER)),
           lambda v: v // 100 <= 29 AND v % 100 <= 59)) AS best
  FROM p
)
SELECT row_id,
       CAST(((best // 100) % 24) * 3600 + (best % 100) * 60 AS INTEGER) AS air_seconds,
       CAST(CASE WHEN (best // 100) % 24 < 6 THEN ((best // 100) % 24) * 60 + best % 100 + 1440
                 ELSE ((best // 100) % 24) * 60 + best % 100 END AS INTEGER) AS air_minute
FROM k
