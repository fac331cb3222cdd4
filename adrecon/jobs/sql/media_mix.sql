-- Latest-year media mix: share of each medium with positive spend.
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
, cells AS (SELECT seg.sector, seg.year, media, sum(spend) AS spend FROM seg JOIN yl USING (sector, year)
          WHERE media IS NOT NULL GROUP BY seg.sector, seg.year, media),
t AS (SELECT sector, sum(spend) AS total FROM cells GROUP BY sector)
SELECT sector, year, media, CAST(spend AS DECIMAL(18, 2)) AS spend, CAST(spend AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS share_pct
FROM cells JOIN t USING (sector) WHERE spend > 0 AND total <> 0
