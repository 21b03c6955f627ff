-- Top 5 recommendations for the customer with the smallest id.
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
    WHERE r <= 5
    UNION ALL
    SELECT i.stock_code, z.stock_code, CAST(0 AS DOUBLE), CAST(0 AS BIGINT)
    FROM item i JOIN (SELECT stock_code FROM item ORDER BY stock_code LIMIT 5 + 1) z
      ON i.stock_code <> z.stock_code) u
  GROUP BY seed, cand),
neighbour AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY seed ORDER BY sim DESC, cand) AS r FROM padded) t
  WHERE r <= 5),
scored AS (
  SELECT p.customer_id, cand,
         CAST(sum(CAST(floor(sim * 1e12 + 0.5) AS BIGINT)) AS BIGINT) AS units,
         min(seed) AS first_seed, arg_min(r, seed) AS first_r, count(*) AS n_seeds
  FROM purchased p JOIN neighbour ON p.stock_code = seed
  WHERE NOT EXISTS (
    SELECT 1 FROM purchased o WHERE o.customer_id = p.customer_id AND o.stock_code = cand)
  GROUP BY p.customer_id, cand),
recs AS (
  SELECT customer_id, CAST(k AS INT) AS rec_rank, cand AS stock_code, units / 1e12 AS score
  FROM (SELECT *, row_number() OVER (
          PARTITION BY customer_id ORDER BY units DESC, first_seed, first_r) AS k FROM scored) t
  WHERE k <= 5),
target AS (SELECT min(customer_id) AS customer_id FROM purchased)
SELECT r.* FROM recs r JOIN target USING (customer_id)
