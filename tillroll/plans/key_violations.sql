-- Normalised keys repeated in the batch or already in the shop tables.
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
SELECT 'customer' AS table_name, concat_ws('|', coalesce(CAST(b.customer_id AS VARCHAR), '')) AS key_text, b.batch_count,
       EXISTS (SELECT 1 FROM shop_customer s WHERE b.customer_id = s.customer_id) AS in_stored
FROM (SELECT customer_id, CAST(count(*) AS BIGINT) AS batch_count FROM n_customer WHERE customer_id IS NOT NULL GROUP BY customer_id) b
WHERE b.batch_count > 1 OR EXISTS (SELECT 1 FROM shop_customer s WHERE b.customer_id = s.customer_id)
UNION ALL
SELECT 'invoice' AS table_name, concat_ws('|', coalesce(CAST(b.invoice_no AS VARCHAR), '')) AS key_text, b.batch_count,
       EXISTS (SELECT 1 FROM shop_invoice s WHERE b.invoice_no = s.invoice_no) AS in_stored
FROM (SELECT invoice_no, CAST(count(*) AS BIGINT) AS batch_count FROM n_invoice WHERE invoice_no IS NOT NULL GROUP BY invoice_no) b
WHERE b.batch_count > 1 OR EXISTS (SELECT 1 FROM shop_invoice s WHERE b.invoice_no = s.invoice_no)
UNION ALL
SELECT 'product' AS table_name, concat_ws('|', coalesce(CAST(b.stock_code AS VARCHAR), '')) AS key_text, b.batch_count,
       EXISTS (SELECT 1 FROM shop_product s WHERE b.stock_code = s.stock_code) AS in_stored
FROM (SELECT stock_code, CAST(count(*) AS BIGINT) AS batch_count FROM n_product WHERE stock_code IS NOT NULL GROUP BY stock_code) b
WHERE b.batch_count > 1 OR EXISTS (SELECT 1 FROM shop_product s WHERE b.stock_code = s.stock_code)
UNION ALL
SELECT 'invoice_details' AS table_name, concat_ws('|', coalesce(CAST(b.invoice_no AS VARCHAR), ''), coalesce(CAST(b.stock_code AS VARCHAR), '')) AS key_text, b.batch_count,
       EXISTS (SELECT 1 FROM shop_invoice_line s WHERE b.invoice_no = s.invoice_no AND b.stock_code = s.stock_code) AS in_stored
FROM (SELECT invoice_no, stock_code, CAST(count(*) AS BIGINT) AS batch_count FROM n_details WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL GROUP BY invoice_no, stock_code) b
WHERE b.batch_count > 1 OR EXISTS (SELECT 1 FROM shop_invoice_line s WHERE b.invoice_no = s.invoice_no AND b.stock_code = s.stock_code)
