-- Normalised rows whose reference has no parent in the batch or the shop tables.
WITH kept AS (
  SELECT * FROM retail_lines
  WHERE NOT (description IS NULL AND unit_price IS NOT DISTINCT FROM 0.0)),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country ORDER BY row_id) AS rn
    FROM kept) t
  WHERE rn = 1),
clean AS (
  SELECT row_id, invoice_no, stock_code, description, abs(quantity) AS quantity,
         CAST(try_strptime(invoice_date, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP) AS invoice_ts,
         unit_price, customer_id, country
  FROM dedup),
n_customer AS (
  SELECT customer_id, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY row_id) AS rn
    FROM clean) t
  WHERE rn = 1),
n_invoice AS (
  SELECT invoice_no, customer_id, invoice_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY row_id) AS rn
    FROM clean) t
  WHERE rn = 1),
n_product AS (
  SELECT stock_code, unit_price, description FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY row_id) AS rn
    FROM clean) t
  WHERE rn = 1),
n_details AS (
  SELECT invoice_no, stock_code, quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_no, stock_code ORDER BY row_id) AS rn
    FROM clean) t
  WHERE rn = 1)
SELECT 'invoice' AS table_name, concat_ws('|', coalesce(CAST(invoice_no AS VARCHAR), '')) AS key_text, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS missing_value
FROM n_invoice c WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM n_customer p WHERE p.customer_id = c.customer_id)
  AND NOT EXISTS (SELECT 1 FROM shop_customer p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT 'invoice_details' AS table_name, concat_ws('|', coalesce(CAST(invoice_no AS VARCHAR), ''), coalesce(CAST(stock_code AS VARCHAR), '')) AS key_text, 'invoice_no' AS column_name, CAST(invoice_no AS VARCHAR) AS missing_value
FROM n_details c WHERE invoice_no IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM n_invoice p WHERE p.invoice_no = c.invoice_no)
  AND NOT EXISTS (SELECT 1 FROM shop_invoice p WHERE p.invoice_no = c.invoice_no)
UNION ALL
SELECT 'invoice_details' AS table_name, concat_ws('|', coalesce(CAST(invoice_no AS VARCHAR), ''), coalesce(CAST(stock_code AS VARCHAR), '')) AS key_text, 'stock_code' AS column_name, CAST(stock_code AS VARCHAR) AS missing_value
FROM n_details c WHERE stock_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM n_product p WHERE p.stock_code = c.stock_code)
  AND NOT EXISTS (SELECT 1 FROM shop_product p WHERE p.stock_code = c.stock_code)
