-- Payloads repeated under two or more sequence numbers.
SELECT customer, amount, category, occurred, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM (SELECT DISTINCT * FROM legacy_txn)
GROUP BY customer, amount, category, occurred
HAVING count(*) >= 2
