-- Spend per customer per 30-day tumbling window aligned to epoch 0.
SELECT customer,
       occurred - (occurred % 2592000000) AS window_start,
       occurred - (occurred % 2592000000) + 2592000000 AS window_end,
       CAST(sum(amount) AS BIGINT) AS total
FROM (SELECT DISTINCT * FROM legacy_txn)
WHERE customer IS NOT NULL
GROUP BY 1, 2, 3
