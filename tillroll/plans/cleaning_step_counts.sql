-- Profile counts and the row count after each cleaning and normalising step.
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
SELECT 'raw_rows' AS measure, CAST(count(*) AS BIGINT) AS amount FROM retail_lines
UNION ALL SELECT 'null_invoice_no', count(*) FILTER (WHERE invoice_no IS NULL) FROM retail_lines
UNION ALL SELECT 'null_stock_code', count(*) FILTER (WHERE stock_code IS NULL) FROM retail_lines
UNION ALL SELECT 'null_description', count(*) FILTER (WHERE description IS NULL) FROM retail_lines
UNION ALL SELECT 'null_quantity', count(*) FILTER (WHERE quantity IS NULL) FROM retail_lines
UNION ALL SELECT 'null_invoice_date', count(*) FILTER (WHERE invoice_date IS NULL) FROM retail_lines
UNION ALL SELECT 'null_unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM retail_lines
UNION ALL SELECT 'null_customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM retail_lines
UNION ALL SELECT 'null_country', count(*) FILTER (WHERE country IS NULL) FROM retail_lines
UNION ALL SELECT 'corrupt_rows', count(*) FILTER (WHERE description IS NULL AND unit_price = 0) FROM retail_lines
UNION ALL SELECT 'after_corrupt', count(*) FROM kept
UNION ALL SELECT 'duplicate_rows', (SELECT count(*) FROM kept) - (SELECT count(*) FROM dedup)
UNION ALL SELECT 'after_dedup', count(*) FROM dedup
UNION ALL SELECT 'customer_rows', count(*) FROM n_customer
UNION ALL SELECT 'invoice_rows', count(*) FROM n_invoice
UNION ALL SELECT 'product_rows', count(*) FROM n_product
UNION ALL SELECT 'invoice_details_rows', count(*) FROM n_details
