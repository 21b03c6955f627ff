-- The four normalised tables of the cleaned feed, stacked.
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
SELECT 'customer' AS table_name, customer_id, country, NULL::VARCHAR AS invoice_no, NULL::TIMESTAMP AS invoice_ts,
       NULL::VARCHAR AS stock_code, NULL::DOUBLE AS unit_price, NULL::VARCHAR AS description, NULL::INT AS quantity FROM n_customer
UNION ALL SELECT 'invoice', customer_id, NULL, invoice_no, invoice_ts, NULL, NULL, NULL, NULL FROM n_invoice
UNION ALL SELECT 'product', NULL, NULL, NULL, NULL, stock_code, unit_price, description, NULL FROM n_product
UNION ALL SELECT 'invoice_details', NULL, NULL, invoice_no, NULL, stock_code, NULL, NULL, quantity FROM n_details
