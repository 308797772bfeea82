-- Load rows of the 84 days up to 2024-04-30T00:00:00Z, both ends inclusive.
SELECT ts, source, metric, value, ukey, version, inserted_at FROM measurement_log
WHERE metric = 'consommation'
  AND ts >= TIMESTAMPTZ '2024-02-06 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-30 00:00:00+00'
