-- Spend in (occurred - 30 days, occurred] per row; equal times include each other.
SELECT seq, customer, occurred,
       CAST(sum(amount) OVER (PARTITION BY customer ORDER BY occurred
                              RANGE BETWEEN 2591999999 PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM (SELECT DISTINCT * FROM legacy_txn)
WHERE customer IS NOT NULL
