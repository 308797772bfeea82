-- Highest version of each key that had arrived when a batch with the key did.
WITH asked AS (
  SELECT DISTINCT received_at, '{"date":' || to_json(strftime(ts, '%Y%m%d')) || ',"metric":' || to_json(metric) || ',"nature":' || to_json(nature) || ',"perimetre":' || to_json(perimetre) || ',"time":' || to_json(strftime(ts, '%H:%M:%S')) || '}' AS ukey
  FROM reading_batches WHERE ts IS NOT NULL AND metric IS NOT NULL AND nature IS NOT NULL AND perimetre IS NOT NULL
)
SELECT a.received_at, a.ukey, m.version AS stored_version, m.value AS stored_value, m.inserted_at AS stored_at
FROM asked a LEFT JOIN measurement_log m ON m.ukey = a.ukey AND m.inserted_at <= a.received_at
QUALIFY row_number() OVER (PARTITION BY a.received_at, a.ukey ORDER BY m.version DESC NULLS LAST, m.inserted_at DESC, m.ts DESC, m.value DESC NULLS LAST) = 1
