-- Compacted copy of the total logs: each live key's latest record with its log columns.
SELECT key, value, topic, partition, "offset", timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC) AS rn FROM total_log)
WHERE rn = 1 AND value IS NOT NULL
