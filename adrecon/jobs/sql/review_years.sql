-- The last three years present in each sector.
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
r AS (SELECT sector, year, row_number() OVER (PARTITION BY sector ORDER BY year DESC) AS k FROM ys)
SELECT sector, max(year) FILTER (WHERE k = 1) AS year_last, max(year) FILTER (WHERE k = 2) AS year_prev,
       max(year) FILTER (WHERE k = 3) AS year_prev2, CAST(count(*) AS INTEGER) AS n_years
FROM r GROUP BY sector
