-- Each raw row's invoice time as a zoneless timestamp.
SELECT row_id, CAST(try_strptime(invoice_date, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP) AS invoice_ts FROM retail_lines
