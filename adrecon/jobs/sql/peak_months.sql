-- The three highest-spending months of each sector and year.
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
, cells AS (SELECT sector, year, month, sum(spend) AS spend FROM seg
          WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY sector, year, month),
r AS (SELECT *, row_number() OVER (PARTITION BY sector, year ORDER BY spend DESC, month ASC) AS rank FROM cells WHERE spend > 0)
SELECT sector, year, CAST(rank AS INTEGER) AS rank, month,
       ['Jan', 'Fév', 'Mar', 'Avr', 'Mai', 'Juin', 'Juil', 'Août', 'Sep', 'Oct', 'Nov', 'Déc'][month] AS month_label,
       CAST(spend AS DECIMAL(18, 2)) AS spend
FROM r WHERE rank <= 3
