-- Current label per code: the latest update wins, a null value deletes.
SELECT code, label FROM (
  SELECT decode(key) AS code, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS label, value IS NULL AS is_delete,
         row_number() OVER (PARTITION BY key ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
  FROM category_log WHERE key IS NOT NULL)
WHERE rn = 1 AND NOT is_delete
