-- Spend in the 30-day window holding the latest event time, 0 when none.
WITH t AS (SELECT DISTINCT * FROM legacy_txn WHERE customer IS NOT NULL),
     a AS (SELECT max(occurred) AS as_of FROM t)
SELECT customer,
       CAST(coalesce(sum(CASE WHEN occurred BETWEEN as_of - (as_of % 2592000000) AND as_of
                              THEN amount ELSE 0 END), 0) AS BIGINT) AS total
FROM t, a
GROUP BY customer
