-- Balance after every transaction in seq order.
SELECT seq, customer,
       CAST(sum(amount) OVER (PARTITION BY customer ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM (SELECT DISTINCT * FROM legacy_txn)
WHERE customer IS NOT NULL
