-- Spend per current label per month.
WITH cur AS (
  SELECT code, label FROM (
    SELECT decode(key) AS code, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS label, value IS NULL AS is_delete,
           row_number() OVER (PARTITION BY key ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
    FROM category_log WHERE key IS NOT NULL)
  WHERE rn = 1 AND NOT is_delete)
SELECT coalesce(cur.label, t.category) AS category, strftime(epoch_ms(t.occurred), '%Y-%m') AS month,
       CAST(sum(t.amount) AS BIGINT) AS total
FROM (SELECT DISTINCT * FROM legacy_txn) t LEFT JOIN cur ON t.category = cur.code
GROUP BY 1, 2
