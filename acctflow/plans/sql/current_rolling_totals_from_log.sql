-- Latest published total per customer and window.
WITH l AS (
  SELECT key, value FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
    FROM total_log WHERE topic = 'customer-rolling-total-topic')
  WHERE rn = 1 AND value IS NOT NULL),
r AS (SELECT key,
             CASE WHEN octet_length(value) = 8 THEN CAST('0x' || hex(value) AS UBIGINT)::HUGEINT END AS u,
             CAST('0x' || hex(key[octet_length(key) - 7:octet_length(key)]) AS UBIGINT)::HUGEINT AS w
      FROM l)
SELECT decode(key[1:octet_length(key) - 8]) AS customer,
       CAST(CASE WHEN w >= 9223372036854775808 THEN w - 18446744073709551616 ELSE w END AS BIGINT) AS window_start,
       CAST(CASE WHEN w >= 9223372036854775808 THEN w - 18446744073709551616 ELSE w END AS BIGINT) + 2592000000 AS window_end,
       CAST(CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END AS BIGINT) AS total
FROM r
