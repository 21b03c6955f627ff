-- Every recommendation request answered at its own size (sizes up to 20), bad ones marked.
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
    WHERE r <= 20
    UNION ALL
    SELECT i.stock_code, z.stock_code, CAST(0 AS DOUBLE), CAST(0 AS BIGINT)
    FROM item i JOIN (SELECT stock_code FROM item ORDER BY stock_code LIMIT 20 + 1) z
      ON i.stock_code <> z.stock_code) u
  GROUP BY seed, cand),
neighbour AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY seed ORDER BY sim DESC, cand) AS r FROM padded) t
  WHERE r <= 20),
buyer AS (SELECT DISTINCT customer_id FROM purchased),
checked AS (
  SELECT r.*, CASE WHEN r.customer_id IS NULL THEN 'null_customer'
                   WHEN r.customer_id NOT IN (SELECT customer_id FROM buyer) THEN 'unknown_customer'
                   WHEN r.top_n < 0 THEN 'bad_top_n' END AS error
  FROM rec_requests r),
target AS (SELECT DISTINCT customer_id, top_n FROM checked WHERE error IS NULL AND top_n > 0),
scored AS (
  SELECT t.customer_id, t.top_n, cand,
         CAST(sum(CAST(floor(sim * 1e12 + 0.5) AS BIGINT)) AS BIGINT) AS units,
         min(seed) AS first_seed, arg_min(r, seed) AS first_r
  FROM target t JOIN purchased p ON p.customer_id = t.customer_id
  JOIN neighbour ON p.stock_code = seed AND r <= t.top_n
  WHERE NOT EXISTS (
    SELECT 1 FROM purchased o WHERE o.customer_id = p.customer_id AND o.stock_code = cand)
  GROUP BY t.customer_id, t.top_n, cand),
ranked AS (
  SELECT customer_id, top_n, CAST(k AS INT) AS rec_rank, cand AS stock_code, units / 1e12 AS score
  FROM (SELECT *, row_number() OVER (
          PARTITION BY customer_id, top_n ORDER BY units DESC, first_seed, first_r) AS k FROM scored) t
  WHERE k <= top_n)
SELECT c.request_id, c.customer_id, x.rec_rank, x.stock_code, x.score, NULL::VARCHAR AS error
FROM checked c JOIN ranked x ON c.customer_id = x.customer_id AND c.top_n = x.top_n
WHERE c.error IS NULL
UNION ALL
SELECT request_id, customer_id, NULL::INT, NULL::VARCHAR, NULL::DOUBLE, error FROM checked WHERE error IS NOT NULL
