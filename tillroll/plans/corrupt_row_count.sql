-- Raw rows with no description and a price of exactly 0, and all rows.
SELECT CAST(count(*) FILTER (WHERE description IS NULL AND unit_price = 0) AS BIGINT) AS corrupt_rows,
       CAST(count(*) AS BIGINT) AS total_rows
FROM retail_lines
