-- Invoice lines with their invoice's customer and a purchase flag.
SELECT l.invoice_no, i.customer_id, l.stock_code, l.quantity, 1 AS purchased
FROM shop_invoice i JOIN shop_invoice_line l ON i.invoice_no = l.invoice_no
