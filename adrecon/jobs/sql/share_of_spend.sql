-- Share of the latest year's spend held by each sector's top 15 advertisers.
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
, t AS (SELECT seg.sector, seg.year, sum(spend) AS total FROM seg JOIN yl USING (sector, year) GROUP BY seg.sector, seg.year),
b AS (SELECT seg.sector, seg.year, brand, sum(spend) AS spend FROM seg JOIN yl USING (sector, year)
          WHERE brand IS NOT NULL GROUP BY seg.sector, seg.year, brand),
r AS (SELECT *, row_number() OVER (PARTITION BY sector ORDER BY spend DESC, brand ASC) AS rank FROM b)
SELECT r.sector, r.year, CAST(rank AS INTEGER) AS rank, brand, CAST(spend AS DECIMAL(18, 2)) AS spend,
       CAST(spend AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS sos_pct
FROM r JOIN t USING (sector, year) WHERE rank <= 15 AND total <> 0
