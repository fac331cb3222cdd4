-- Plan workbook rows that cannot become booked slots, with the first reason that applies.
WITH p AS (
  SELECT *, regexp_replace(date_raw, '^\s+|\s+$', '', 'g') AS d FROM plan_cells
), parsed AS (
  SELECT *,
    CASE
      WHEN regexp_matches(d, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( 00:00:00)?$')
        THEN try_strptime(regexp_extract(d, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%d/%m/%Y')
      WHEN regexp_matches(d, '^[0-9]{2}-[0-9]{2}-[0-9]{4}( 00:00:00)?$')
        THEN try_strptime(regexp_extract(d, '^([0-9]{2}-[0-9]{2}-[0-9]{4})', 1), '%d-%m-%Y')
      WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$')
        THEN try_strptime(regexp_extract(d, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d')
    END AS parsed_date
  FROM p
)
SELECT slot_id, workbook, sheet_name, row_no, date_raw, plan_code,
  CASE
    WHEN row_no <= 1 THEN 'header'
    WHEN plan_code IS NULL OR regexp_replace(plan_code, '^\s+|\s+$', '', 'g') = '' THEN 'blank_code'
    ELSE 'bad_date'
  END AS reason
FROM parsed
WHERE row_no <= 1 OR plan_code IS NULL OR regexp_replace(plan_code, '^\s+|\s+$', '', 'g') = '' OR parsed_date IS NULL
