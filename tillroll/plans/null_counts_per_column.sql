-- Nulls per raw column of retail_lines.
SELECT 'invoice_no' AS column_name, CAST(count(*) FILTER (WHERE invoice_no IS NULL) AS BIGINT) AS null_count FROM retail_lines
 UNION ALL
SELECT 'stock_code' AS column_name, CAST(count(*) FILTER (WHERE stock_code IS NULL) AS BIGINT) AS null_count FROM retail_lines
 UNION ALL
SELECT 'description' AS column_name, CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) AS null_count FROM retail_lines
 UNION ALL
SELECT 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_count FROM retail_lines
 UNION ALL
SELECT 'invoice_date' AS column_name, CAST(count(*) FILTER (WHERE invoice_date IS NULL) AS BIGINT) AS null_count FROM retail_lines
 UNION ALL
SELECT 'unit_price' AS column_name, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_count FROM retail_lines
 UNION ALL
SELECT 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count FROM retail_lines
 UNION ALL
SELECT 'country' AS column_name, CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_count FROM retail_lines
