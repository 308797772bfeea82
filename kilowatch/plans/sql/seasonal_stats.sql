-- Baseline buckets of the training rows (as_of 2024-04-30, 84 days back, last 24 h held out).
WITH r AS (
  SELECT ts, source, metric, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         (isodow(ts AT TIME ZONE 'UTC') - 1)::INTEGER AS dow, hour(ts AT TIME ZONE 'UTC')::INTEGER AS hour,
         minute(ts AT TIME ZONE 'UTC')::INTEGER AS minute
  FROM measurement_log
  WHERE metric = 'consommation'
    AND ts >= TIMESTAMPTZ '2024-02-06 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-30 00:00:00+00'),
t AS (SELECT * FROM r WHERE value IS NOT NULL AND ts < TIMESTAMPTZ '2024-04-29 00:00:00+00'),
s AS (SELECT * FROM r WHERE value IS NOT NULL AND ts >= TIMESTAMPTZ '2024-04-29 00:00:00+00')
SELECT dow, hour, minute, avg(value) AS mean, nullif(stddev_samp(value), 0) AS std, count(*) AS samples
FROM t GROUP BY dow, hour, minute HAVING count(*) >= 20
