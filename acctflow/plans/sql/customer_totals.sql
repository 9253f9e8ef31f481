-- Lifetime balance per customer over distinct legacy rows.
SELECT customer, CAST(sum(amount) AS BIGINT) AS total
FROM (SELECT DISTINCT * FROM legacy_txn)
WHERE customer IS NOT NULL
GROUP BY customer
