-- Latest 100 load rows of the raw log by event time.
SELECT ts, source, metric, value, ukey, version, inserted_at FROM measurement_log
WHERE metric = 'consommation'
ORDER BY ts DESC, ukey, version, inserted_at LIMIT 100
