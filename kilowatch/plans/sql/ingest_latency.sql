-- Arrival delay of first versions, earliest first-version row per key.
WITH f AS (
  SELECT ukey, inserted_at, ts, source, metric FROM measurement_log WHERE version = 1
  QUALIFY row_number() OVER (PARTITION BY ukey ORDER BY inserted_at, ts, source NULLS FIRST, metric NULLS FIRST) = 1),
d AS (SELECT *, (epoch_us(inserted_at) - epoch_us(ts)) / 1e6 AS delay FROM f)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS data_day, source, metric, count(*) AS keys,
       min(delay) AS min_delay_s, avg(delay) AS avg_delay_s, max(delay) AS max_delay_s
FROM d GROUP BY ALL
