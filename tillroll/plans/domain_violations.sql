-- Normalised values that do not fit the stored column types.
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
SELECT 'invoice' AS table_name, concat_ws('|', coalesce(CAST(invoice_no AS VARCHAR), '')) AS key_text, 'invoice_no' AS column_name, invoice_no AS bad_value FROM n_invoice WHERE coalesce(length(invoice_no) > 7, false)
UNION ALL
SELECT 'invoice_details' AS table_name, concat_ws('|', coalesce(CAST(invoice_no AS VARCHAR), ''), coalesce(CAST(stock_code AS VARCHAR), '')) AS key_text, 'invoice_no' AS column_name, invoice_no AS bad_value FROM n_details WHERE coalesce(length(invoice_no) > 7, false)
UNION ALL
SELECT 'product' AS table_name, concat_ws('|', coalesce(CAST(stock_code AS VARCHAR), '')) AS key_text, 'stock_code' AS column_name, stock_code AS bad_value FROM n_product WHERE coalesce(length(stock_code) > 50, false)
UNION ALL
SELECT 'invoice_details' AS table_name, concat_ws('|', coalesce(CAST(invoice_no AS VARCHAR), ''), coalesce(CAST(stock_code AS VARCHAR), '')) AS key_text, 'stock_code' AS column_name, stock_code AS bad_value FROM n_details WHERE coalesce(length(stock_code) > 50, false)
UNION ALL
SELECT 'customer' AS table_name, concat_ws('|', coalesce(CAST(customer_id AS VARCHAR), '')) AS key_text, 'country' AS column_name, country AS bad_value FROM n_customer WHERE coalesce(length(country) > 50, false)
UNION ALL
SELECT 'customer' AS table_name, concat_ws('|', coalesce(CAST(customer_id AS VARCHAR), '')) AS key_text, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS bad_value FROM n_customer WHERE coalesce(customer_id < -2147483648 OR customer_id > 2147483647, false)
UNION ALL
SELECT 'invoice' AS table_name, concat_ws('|', coalesce(CAST(invoice_no AS VARCHAR), '')) AS key_text, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS bad_value FROM n_invoice WHERE coalesce(customer_id < -2147483648 OR customer_id > 2147483647, false)
UNION ALL
SELECT 'product' AS table_name, concat_ws('|', coalesce(CAST(stock_code AS VARCHAR), '')) AS key_text, 'unit_price' AS column_name, rtrim(rtrim(printf('%.12f', unit_price), '0'), '.') AS bad_value FROM n_product WHERE coalesce(abs(TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38,2))) > 99999999.99, false)
