-- Ten highest totals per window, ties by customer bytes.
WITH w AS (
  SELECT occurred - (occurred % 2592000000) AS window_start, customer, CAST(sum(amount) AS BIGINT) AS total
  FROM (SELECT DISTINCT * FROM legacy_txn)
  WHERE customer IS NOT NULL
  GROUP BY 1, 2)
SELECT window_start, CAST(rank AS INTEGER) AS rank, customer, total
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY total DESC, customer ASC) AS rank FROM w)
WHERE rank <= 10
