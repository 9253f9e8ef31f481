-- Live keys of the total logs as a compacted reader sees them.
SELECT topic, key, value, partition, "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC) AS rn FROM total_log)
WHERE rn = 1 AND value IS NOT NULL
