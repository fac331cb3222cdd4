-- Share of each known medium in each year's spend of a sector, for media with positive spend overall.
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
          WHERE year IS NOT NULL AND media IS NOT NULL GROUP BY sector, year, media),
yt AS (SELECT sector, year, sum(spend) AS total FROM cells GROUP BY sector, year),
km AS (SELECT * FROM (VALUES ('AF', 1), ('PR', 2), ('RD', 3), ('TV', 4), ('CN', 5)) v(media, media_order)),
inc AS (SELECT sector, media FROM cells WHERE media IN ('AF', 'TV', 'RD', 'PR', 'CN')
        GROUP BY sector, media HAVING sum(spend) > 0)
SELECT ys.sector, ys.year, inc.media, CAST(km.media_order AS INTEGER) AS media_order,
       CASE WHEN coalesce(cells.spend, 0) > 0 AND yt.total <> 0
            THEN CAST(cells.spend AS DOUBLE) / CAST(yt.total AS DOUBLE) END AS share
FROM ys JOIN inc ON ys.sector = inc.sector JOIN km ON km.media = inc.media
LEFT JOIN cells ON cells.sector = ys.sector AND cells.year = ys.year AND cells.media = inc.media
LEFT JOIN yt ON yt.sector = ys.sector AND yt.year = ys.year
