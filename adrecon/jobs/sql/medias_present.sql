-- Known media with at least one positive spend row in each sector, in review order.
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
, pos AS (SELECT sector, list(DISTINCT media) FILTER (WHERE spend > 0 AND media IN ('AF', 'TV', 'RD', 'PR', 'CN')) AS got
          FROM seg GROUP BY sector)
SELECT sector, list_filter(['AF', 'TV', 'RD', 'PR', 'CN'], lambda m: list_contains(coalesce(got, []), m)) AS medias
FROM pos
