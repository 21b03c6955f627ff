-- Corrupt-free raw rows with exact repeats removed, earliest row_id kept.
WITH kept AS (
  SELECT * FROM retail_lines
  WHERE NOT (description IS NULL AND unit_price IS NOT DISTINCT FROM 0.0)),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country ORDER BY row_id) AS rn
    FROM kept) t
  WHERE rn = 1)
SELECT * FROM dedup
