-- Cosine similarity of every co-bought ordered item pair.
WITH purchased AS (
  SELECT DISTINCT i.customer_id, l.stock_code
  FROM shop_invoice i JOIN shop_invoice_line l ON i.invoice_no = l.invoice_no
  WHERE i.customer_id IS NOT NULL AND l.stock_code IS NOT NULL),
item AS (SELECT stock_code, count(*) AS n FROM purchased GROUP BY stock_code),
pair AS (
  SELECT a.stock_code AS seed, b.stock_code AS cand, count(*) AS co
  FROM purchased a JOIN purchased b
    ON a.customer_id = b.customer_id AND a.stock_code <> b.stock_code
  GROUP BY a.stock_code, b.stock_code),
cosine AS (
  SELECT seed, cand, co, sqrt(CAST(co * co AS DOUBLE) / (x.n * y.n)) AS sim
  FROM pair JOIN item x ON seed = x.stock_code JOIN item y ON cand = y.stock_code)
SELECT seed, cand, sim FROM cosine
