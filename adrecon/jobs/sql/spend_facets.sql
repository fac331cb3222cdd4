-- Each sector with its sorted sub-sectors, sorted years and row count.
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
SELECT sector,
       coalesce(list_sort(list(DISTINCT sub_sector) FILTER (WHERE sub_sector IS NOT NULL)), []) AS sub_sectors,
       coalesce(list_sort(list(DISTINCT year) FILTER (WHERE year IS NOT NULL)), []) AS years,
       count(*) AS n_rows
FROM seg GROUP BY sector
