-- Spend per customer per UTC calendar month.
SELECT customer, strftime(epoch_ms(occurred), '%Y-%m') AS month, CAST(sum(amount) AS BIGINT) AS total
FROM (SELECT DISTINCT * FROM legacy_txn)
WHERE customer IS NOT NULL
GROUP BY 1, 2
