-- Normalised rows in stored form that break a not-null rule.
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
  WHERE rn = 1),
s_customer AS (SELECT customer_id, coalesce(country, '') AS country FROM n_customer),
s_product AS (
  SELECT stock_code, TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS unit_price,
         coalesce(description, '') AS description FROM n_product)
SELECT 'customer' AS table_name, concat_ws('|', coalesce(CAST(customer_id AS VARCHAR), '')) AS key_text, 'customer_id' AS column_name FROM s_customer WHERE customer_id IS NULL
UNION ALL
SELECT 'customer' AS table_name, concat_ws('|', coalesce(CAST(customer_id AS VARCHAR), '')) AS key_text, 'country' AS column_name FROM s_customer WHERE country IS NULL
UNION ALL
SELECT 'invoice' AS table_name, concat_ws('|', coalesce(CAST(invoice_no AS VARCHAR), '')) AS key_text, 'invoice_no' AS column_name FROM n_invoice WHERE invoice_no IS NULL
UNION ALL
SELECT 'invoice' AS table_name, concat_ws('|', coalesce(CAST(invoice_no AS VARCHAR), '')) AS key_text, 'customer_id' AS column_name FROM n_invoice WHERE customer_id IS NULL
UNION ALL
SELECT 'invoice' AS table_name, concat_ws('|', coalesce(CAST(invoice_no AS VARCHAR), '')) AS key_text, 'invoice_ts' AS column_name FROM n_invoice WHERE invoice_ts IS NULL
UNION ALL
SELECT 'product' AS table_name, concat_ws('|', coalesce(CAST(stock_code AS VARCHAR), '')) AS key_text, 'stock_code' AS column_name FROM s_product WHERE stock_code IS NULL
UNION ALL
SELECT 'product' AS table_name, concat_ws('|', coalesce(CAST(stock_code AS VARCHAR), '')) AS key_text, 'unit_price' AS column_name FROM s_product WHERE unit_price IS NULL
UNION ALL
SELECT 'product' AS table_name, concat_ws('|', coalesce(CAST(stock_code AS VARCHAR), '')) AS key_text, 'description' AS column_name FROM s_product WHERE description IS NULL
UNION ALL
SELECT 'invoice_details' AS table_name, concat_ws('|', coalesce(CAST(invoice_no AS VARCHAR), ''), coalesce(CAST(stock_code AS VARCHAR), '')) AS key_text, 'invoice_no' AS column_name FROM n_details WHERE invoice_no IS NULL
UNION ALL
SELECT 'invoice_details' AS table_name, concat_ws('|', coalesce(CAST(invoice_no AS VARCHAR), ''), coalesce(CAST(stock_code AS VARCHAR), '')) AS key_text, 'stock_code' AS column_name FROM n_details WHERE stock_code IS NULL
UNION ALL
SELECT 'invoice_details' AS table_name, concat_ws('|', coalesce(CAST(invoice_no AS VARCHAR), ''), coalesce(CAST(stock_code AS VARCHAR), '')) AS key_text, 'quantity' AS column_name FROM n_details WHERE quantity IS NULL
