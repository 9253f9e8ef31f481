-- Legacy rows with a representable event time.
SELECT seq, customer, amount, category, occurred, epoch_ms(occurred) AS event_time
FROM (SELECT DISTINCT * FROM legacy_txn)
WHERE occurred BETWEEN 0 AND 253402300799999
