-- Each known medium's spend in every year of its sector, zero-filled.
WITH s AS (
  SELECT regexp_replace(secteur, '^\s+|\s+$', '', 'g') AS sector,
         regexp_replace(sous_secteur, '^\s+|\s+$', '', 'g') AS sub_sector,
         anp AS year, moisp AS month, media, supportp AS support, marque AS brand,
         CASE WHEN regexp_matches(regexp_replace(tarif, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
              THEN CAST(regexp_replace(tarif, '^\s+|\s+$', '', 'g') AS DECIMAL(18, 2))
              ELSE CAST(0 AS DECIMAL(18, 2)) END AS spend
  FROM spend_rows
), seg AS (SELECT * FROM s WHERE sector IS NOT NULL AND sector <> ''),
yl AS (SELECT sector, max(year) AS year FROM seg WHERE year IS NOT NULL GROUP BY sector)
, ys AS (SELECT DISTINCT sector, year FROM seg WHERE year IS NOT NULL),
cells AS (SELECT sector, year, media, sum(spend) AS spend FROM seg
          WHERE year IS NOT NULL AND media IN ('AF', 'TV', 'RD', 'PR', 'CN') GROUP BY sector, year, media)
SELECT ys.sector, m.media, ys.year, CAST(coalesce(cells.spend, 0) AS DECIMAL(18, 2)) AS spend
FROM ys CROSS JOIN (SELECT unnest(['AF', 'TV', 'RD', 'PR', 'CN']) AS media) m
LEFT JOIN cells ON cells.sector = ys.sector AND cells.year = ys.year AND cells.media = m.media
