-- Each item's ascending buyer list and its length.
WITH purchased AS (
  SELECT DISTINCT i.customer_id, l.stock_code
  FROM shop_invoice i JOIN shop_invoice_line l ON i.invoice_no = l.invoice_no
  WHERE i.customer_id IS NOT NULL AND l.stock_code IS NOT NULL)
SELECT stock_code, list_sort(list(customer_id)) AS buyers, CAST(count(*) AS BIGINT) AS n_buyers
FROM purchased GROUP BY stock_code
