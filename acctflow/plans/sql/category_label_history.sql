-- Label validity intervals per code.
SELECT partition, "offset", code, label, valid_from, valid_until FROM (
  SELECT partition, "offset", decode(key) AS code,
         CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS label, value IS NULL AS is_delete,
         timestamp AS valid_from,
         lead(timestamp) OVER (PARTITION BY key ORDER BY timestamp, partition, "offset") AS valid_until
  FROM category_log WHERE key IS NOT NULL)
WHERE NOT is_delete
