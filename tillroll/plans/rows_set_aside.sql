-- Raw rows that cannot be stored, with the first rule each breaks.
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
  FROM retail_lines)
SELECT * FROM tagged WHERE reason IS NOT NULL
