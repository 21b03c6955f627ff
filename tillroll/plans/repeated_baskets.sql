-- Customers whose exact basket another customer also has.
WITH purchased AS (
  SELECT DISTINCT i.customer_id, l.stock_code
  FROM shop_invoice i JOIN shop_invoice_line l ON i.invoice_no = l.invoice_no
  WHERE i.customer_id IS NOT NULL AND l.stock_code IS NOT NULL),
baskets AS (SELECT customer_id, list_sort(list(stock_code)) AS basket FROM purchased GROUP BY customer_id),
per AS (SELECT basket, count(*) AS holders FROM baskets GROUP BY basket)
SELECT CAST(coalesce(sum(holders), 0) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS distinct_baskets,
       CAST(coalesce(sum(holders), 0) - count(*) AS BIGINT) AS duplicate_baskets FROM per
