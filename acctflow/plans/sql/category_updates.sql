-- Typed updates of the category log.
SELECT partition, "offset", timestamp AS arrival, decode(key) AS code,
       CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS label, value IS NULL AS is_delete
FROM category_log
WHERE key IS NOT NULL
