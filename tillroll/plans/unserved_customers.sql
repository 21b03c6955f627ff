-- Requested customers without any purchase, and whether they are listed.
WITH purchased AS (
  SELECT DISTINCT i.customer_id, l.stock_code
  FROM shop_invoice i JOIN shop_invoice_line l ON i.invoice_no = l.invoice_no
  WHERE i.customer_id IS NOT NULL AND l.stock_code IS NOT NULL)
SELECT r.customer_id, CAST(count(*) AS BIGINT) AS requests,
       EXISTS (SELECT 1 FROM shop_customer c WHERE c.customer_id = r.customer_id) AS listed
FROM rec_requests r WHERE r.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM purchased p WHERE p.customer_id = r.customer_id)
GROUP BY r.customer_id
