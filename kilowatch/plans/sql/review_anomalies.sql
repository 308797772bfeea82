-- Stored anomalies scored again with the latest values at the same second.
WITH latest AS (
  SELECT * FROM measurement_log
  QUALIFY row_number() OVER (PARTITION BY ukey ORDER BY version DESC, inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1
), stored AS (
  SELECT * FROM anomaly_log WHERE isfinite(value) AND isfinite(mean) AND isfinite(std) AND isfinite(threshold) AND std > 0
  QUALIFY row_number() OVER (PARTITION BY ts, source, metric, value ORDER BY inserted_at DESC, mean DESC, std DESC, threshold DESC) = 1
), scored AS (
  SELECT a.ts, a.source, a.metric, a.value, a.threshold, l.ukey, CASE WHEN NOT isnan(l.value) THEN (l.value - a.mean) / a.std END AS z
  FROM stored a LEFT JOIN latest l ON l.source = a.source AND l.metric = a.metric AND date_trunc('second', l.ts) = date_trunc('second', a.ts)
), best AS (
  SELECT *, count(ukey) OVER (PARTITION BY ts, source, metric, value) AS found FROM scored
  QUALIFY row_number() OVER (PARTITION BY ts, source, metric, value ORDER BY abs(z) DESC NULLS LAST, z DESC) = 1
)
SELECT ts, source, metric, value, z AS current_zscore,
       CASE WHEN found = 0 THEN 'missing' WHEN z IS NULL THEN 'erased' WHEN abs(z) >= threshold THEN 'holds' ELSE 'withdrawn' END AS status
FROM best
