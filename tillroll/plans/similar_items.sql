-- Each item's 10 nearest items with shared-buyer counts and descriptions.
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
  FROM pair JOIN item x ON seed = x.stock_code JOIN item y ON cand = y.stock_code),
padded AS (
  SELECT seed, cand, max(sim) AS sim, max(co) AS co FROM (
    SELECT seed, cand, sim, co FROM (
      SELECT *, row_number() OVER (PARTITION BY seed ORDER BY sim DESC, cand) AS r FROM cosine) t
    WHERE r <= 10
    UNION ALL
    SELECT i.stock_code, z.stock_code, CAST(0 AS DOUBLE), CAST(0 AS BIGINT)
    FROM item i JOIN (SELECT stock_code FROM item ORDER BY stock_code LIMIT 10 + 1) z
      ON i.stock_code <> z.stock_code) u
  GROUP BY seed, cand),
neighbour AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY seed ORDER BY sim DESC, cand) AS r FROM padded) t
  WHERE r <= 10)
SELECT seed, CAST(r AS INT) AS nb_rank, cand, sim, CAST(co AS BIGINT) AS co, p.description AS cand_description
FROM neighbour LEFT JOIN shop_product p ON cand = p.stock_code
