-- Decoded published totals: customer, window start and total per record.
WITH r AS (
  SELECT *,
         CASE WHEN octet_length(value) = 8 THEN CAST('0x' || hex(value) AS UBIGINT)::HUGEINT END AS u,
         CASE WHEN topic = 'customer-rolling-total-topic' AND octet_length(key) >= 8
              THEN CAST('0x' || hex(key[octet_length(key) - 7:octet_length(key)]) AS UBIGINT)::HUGEINT END AS w
  FROM total_log)
SELECT topic, partition, "offset",
       CASE WHEN topic = 'customer-rolling-total-topic' THEN decode(key[1:octet_length(key) - 8])
            ELSE decode(key) END AS customer,
       CAST(CASE WHEN w >= 9223372036854775808 THEN w - 18446744073709551616 ELSE w END AS BIGINT) AS window_start,
       CAST(CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END AS BIGINT) AS total,
       CASE WHEN value IS NULL THEN 'tombstone' WHEN octet_length(value) <> 8 THEN 'bad_length' ELSE 'ok' END AS status
FROM r
