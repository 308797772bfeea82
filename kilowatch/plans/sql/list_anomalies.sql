-- First 500 load anomalies from April 2024 on, ascending.
SELECT ts, source, metric, value, zscore, mean, std, threshold, dow, hour, minute, inserted_at FROM anomaly_log
WHERE ts >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND metric = 'consommation'
ORDER BY ts, source, metric, inserted_at, value NULLS FIRST LIMIT 500
