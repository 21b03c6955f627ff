-- Shared-buyer counts of every co-bought ordered item pair.
WITH purchased AS (
  SELECT DISTINCT i.customer_id, l.stock_code
  FROM shop_invoice i JOIN shop_invoice_line l ON i.invoice_no = l.invoice_no
  WHERE i.customer_id IS NOT NULL AND l.stock_code IS NOT NULL)
SELECT a.stock_code AS seed, b.stock_code AS cand, CAST(count(*) AS BIGINT) AS co
FROM purchased a JOIN purchased b ON a.customer_id = b.customer_id AND a.stock_code <> b.stock_code
GROUP BY 1, 2
