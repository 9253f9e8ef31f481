-- Latest published total per customer; damaged values give null.
WITH l AS (
  SELECT key, value FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
    FROM total_log WHERE topic = 'customer-total-topic')
  WHERE rn = 1 AND value IS NOT NULL),
r AS (SELECT key, CASE WHEN octet_length(value) = 8 THEN CAST('0x' || hex(value) AS UBIGINT)::HUGEINT END AS u FROM l)
SELECT decode(key) AS customer,
       CAST(CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END AS BIGINT) AS total
FROM r
