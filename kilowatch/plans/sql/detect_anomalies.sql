-- Load anomalies at as_of 2024-04-30T00:00:00Z: |z| >= 3 against buckets of 20 or more samples.
WITH r AS (
  SELECT ts, source, metric, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         (isodow(ts AT TIME ZONE 'UTC') - 1)::INTEGER AS dow, hour(ts AT TIME ZONE 'UTC')::INTEGER AS hour,
         minute(ts AT TIME ZONE 'UTC')::INTEGER AS minute
  FROM measurement_log
  WHERE metric = 'consommation'
    AND ts >= TIMESTAMPTZ '2024-02-06 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-30 00:00:00+00'),
t AS (SELECT * FROM r WHERE value IS NOT NULL AND ts < TIMESTAMPTZ '2024-04-29 00:00:00+00'),
s AS (SELECT * FROM r WHERE value IS NOT NULL AND ts >= TIMESTAMPTZ '2024-04-29 00:00:00+00'),
b AS (SELECT dow, hour, minute, avg(value) AS mean, nullif(stddev_samp(value), 0) AS std
      FROM t GROUP BY dow, hour, minute HAVING count(*) >= 20)
SELECT s.ts, s.source, s.metric, s.value, (s.value - b.mean) / b.std AS zscore, b.mean, b.std,
       3.0::DOUBLE AS threshold, s.dow, s.hour, s.minute
FROM s JOIN b USING (dow, hour, minute)
WHERE b.std IS NOT NULL AND abs((s.value - b.mean) / b.std) >= 3.0
