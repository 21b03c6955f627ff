-- Distinct items of the customer with the smallest id, in code order.
WITH purchased AS (
  SELECT DISTINCT i.customer_id, l.stock_code
  FROM shop_invoice i JOIN shop_invoice_line l ON i.invoice_no = l.invoice_no
  WHERE i.customer_id IS NOT NULL AND l.stock_code IS NOT NULL),
target AS (SELECT min(customer_id) AS customer_id FROM purchased)
SELECT CAST(row_number() OVER (ORDER BY stock_code) AS INT) AS item_pos, stock_code
FROM purchased JOIN target USING (customer_id)
