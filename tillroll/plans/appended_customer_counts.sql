-- New customers of the cleaned feed appended to shop_customer, and its total after.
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
new AS (SELECT * FROM n_customer c WHERE customer_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM shop_customer s WHERE s.customer_id = c.customer_id))
SELECT CAST((SELECT count(*) FROM new) AS BIGINT) AS rows_appended,
       CAST((SELECT count(*) FROM new) + (SELECT count(*) FROM shop_customer) AS BIGINT) AS total_rows
