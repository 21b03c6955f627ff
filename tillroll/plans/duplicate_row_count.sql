-- Distinct raw rows and surplus copies after corrupt rows are dropped.
WITH kept AS (
  SELECT * FROM retail_lines
  WHERE NOT (description IS NULL AND unit_price IS NOT DISTINCT FROM 0.0)),
groups AS (SELECT count(*) AS copies FROM kept GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country)
SELECT CAST(count(*) AS BIGINT) AS distinct_rows, CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS duplicate_rows FROM groups
