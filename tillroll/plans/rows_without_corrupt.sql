-- retail_lines without its corrupt rows.
WITH kept AS (
  SELECT * FROM retail_lines
  WHERE NOT (description IS NULL AND unit_price IS NOT DISTINCT FROM 0.0))
SELECT * FROM kept
