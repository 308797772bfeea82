-- Daily replay of the load detector: one run per midnight from 2024-01-02 to 2024-05-01, each
-- scoring its last 24 hours against buckets (20 samples or more) of its own trailing 84 days.
WITH runs AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2024-01-02 00:00:00+00', TIMESTAMPTZ '2024-05-01 00:00:00+00', INTERVAL 1 DAY)) AS as_of),
r AS (
  SELECT ts, source, metric, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         (isodow(ts AT TIME ZONE 'UTC') - 1)::INTEGER AS dow, hour(ts AT TIME ZONE 'UTC')::INTEGER AS hour,
         minute(ts AT TIME ZONE 'UTC')::INTEGER AS minute
  FROM measurement_log
  WHERE metric = 'consommation'),
w AS (
  SELECT runs.as_of, r.* FROM runs JOIN r ON r.ts >= runs.as_of - INTERVAL 84 DAY AND r.ts <= runs.as_of
  WHERE r.value IS NOT NULL),
b AS (
  SELECT as_of, dow, hour, minute, avg(value) AS mean, nullif(stddev_samp(value), 0) AS std
  FROM w WHERE ts < as_of - INTERVAL 1 DAY
  GROUP BY as_of, dow, hour, minute HAVING count(*) >= 20)
SELECT s.as_of, s.ts, s.source, s.metric, s.value, (s.value - b.mean) / b.std AS zscore, b.mean, b.std,
       3.0::DOUBLE AS threshold, s.dow, s.hour, s.minute
FROM w s JOIN b USING (as_of, dow, hour, minute)
WHERE s.ts >= s.as_of - INTERVAL 1 DAY AND b.std IS NOT NULL AND abs((s.value - b.mean) / b.std) >= 3.0
