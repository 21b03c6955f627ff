-- Rows before, deleted and after in each shop table when the erasure requests cascade.
WITH req AS (SELECT DISTINCT entity, entity_key FROM delete_requests),
gone_c AS (SELECT customer_id FROM shop_customer
           WHERE CAST(customer_id AS VARCHAR) IN (SELECT entity_key FROM req WHERE entity = 'customer')),
gone_i AS (SELECT invoice_no FROM shop_invoice
           WHERE customer_id IN (SELECT customer_id FROM gone_c)
              OR invoice_no IN (SELECT entity_key FROM req WHERE entity = 'invoice')),
gone_p AS (SELECT stock_code FROM shop_product
           WHERE stock_code IN (SELECT entity_key FROM req WHERE entity = 'product')),
gone_l AS (SELECT * FROM shop_invoice_line
           WHERE invoice_no IN (SELECT invoice_no FROM gone_i)
              OR stock_code IN (SELECT entity_key FROM req WHERE entity = 'product')),
c AS (
  SELECT 'customer' AS table_name, (SELECT count(*) FROM shop_customer) AS b, (SELECT count(*) FROM gone_c) AS d
  UNION ALL SELECT 'invoice', (SELECT count(*) FROM shop_invoice), (SELECT count(*) FROM gone_i)
  UNION ALL SELECT 'product', (SELECT count(*) FROM shop_product), (SELECT count(*) FROM gone_p)
  UNION ALL SELECT 'invoice_details', (SELECT count(*) FROM shop_invoice_line), (SELECT count(*) FROM gone_l))
SELECT table_name, CAST(b AS BIGINT) AS rows_before, CAST(d AS BIGINT) AS rows_deleted,
       CAST(b - d AS BIGINT) AS rows_after FROM c
