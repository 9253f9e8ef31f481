-- Spend in the row's own 30-day window after every transaction in seq order.
SELECT seq, customer,
       occurred - (occurred % 2592000000) AS window_start,
       occurred - (occurred % 2592000000) + 2592000000 AS window_end,
       CAST(sum(amount) OVER (PARTITION BY customer, occurred - (occurred % 2592000000) ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM (SELECT DISTINCT * FROM legacy_txn)
WHERE customer IS NOT NULL
