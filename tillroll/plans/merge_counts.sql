-- Rows inserted into and skipped by each shop table when the feed's new keys are merged.
WITH tagged AS (
  SELECT *, CASE
      WHEN customer_id IS NULL THEN 'null_customer'
      WHEN unit_price IS NULL THEN 'null_price'
      WHEN NOT (regexp_matches(invoice_date, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?$')
                OR regexp_matches(invoice_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$'))
           OR try_strptime(invoice_date, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%Y-%m-%d %H:%M:%S']) IS NULL THEN 'bad_date'
      WHEN coalesce(length(invoice_no) > 7 OR length(stock_code) > 50 OR length(country) > 50, false)
        THEN 'long_text'
      WHEN customer_id < -2147483648 OR customer_id > 2147483647
           OR abs(TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38,2))) > 99999999.99 THEN 'out_of_range'
    END AS reason
  FROM retail_lines),
kept AS (
  SELECT * EXCLUDE (reason) FROM tagged
  WHERE reason IS NULL
    AND NOT (description IS NULL AND unit_price IS NOT DISTINCT FROM 0.0)),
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
m AS (
SELECT 'customer' AS table_name, (SELECT count(*) FROM shop_customer) AS rows_before,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_customer s WHERE b.customer_id = s.customer_id)) AS rows_inserted,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM shop_customer s WHERE b.customer_id = s.customer_id)) AS rows_skipped
FROM n_customer b
UNION ALL
SELECT 'invoice' AS table_name, (SELECT count(*) FROM shop_invoice) AS rows_before,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_invoice s WHERE b.invoice_no = s.invoice_no)) AS rows_inserted,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM shop_invoice s WHERE b.invoice_no = s.invoice_no)) AS rows_skipped
FROM n_invoice b
UNION ALL
SELECT 'product' AS table_name, (SELECT count(*) FROM shop_product) AS rows_before,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_product s WHERE b.stock_code = s.stock_code)) AS rows_inserted,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM shop_product s WHERE b.stock_code = s.stock_code)) AS rows_skipped
FROM n_product b
UNION ALL
SELECT 'invoice_details' AS table_name, (SELECT count(*) FROM shop_invoice_line) AS rows_before,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_invoice_line s WHERE b.invoice_no = s.invoice_no AND b.stock_code = s.stock_code)) AS rows_inserted,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM shop_invoice_line s WHERE b.invoice_no = s.invoice_no AND b.stock_code = s.stock_code)) AS rows_skipped
FROM n_details b)
SELECT table_name, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_inserted AS BIGINT) AS rows_inserted,
       CAST(rows_skipped AS BIGINT) AS rows_skipped, CAST(rows_before + rows_inserted AS BIGINT) AS rows_after FROM m
