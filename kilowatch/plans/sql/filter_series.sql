-- France load rows of the first week of March 2024, bounds inclusive.
SELECT ts, source, metric, value, ukey, version, inserted_at FROM measurement_log
WHERE ts >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-03-07 23:59:59+00'
  AND source = 'France' AND metric = 'consommation'
