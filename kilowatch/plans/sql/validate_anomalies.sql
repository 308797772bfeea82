-- Delivered anomalies with the reasons they break the storage rules.
WITH v AS (
  SELECT *, list_filter([
      CASE WHEN ts IS NULL THEN 'ts' END, CASE WHEN source IS NULL THEN 'source' END,
      CASE WHEN metric IS NULL THEN 'metric' END, CASE WHEN zscore IS NULL THEN 'zscore' END,
      CASE WHEN mean IS NULL THEN 'mean' END, CASE WHEN std IS NULL THEN 'std' END,
      CASE WHEN threshold IS NULL THEN 'threshold' END,
      CASE WHEN dow IS NULL OR dow NOT BETWEEN 0 AND 6 THEN 'dow' END,
      CASE WHEN hour IS NULL OR hour NOT BETWEEN 0 AND 23 THEN 'hour' END,
      CASE WHEN minute IS NULL OR minute NOT BETWEEN 0 AND 59 THEN 'minute' END], lambda x: x IS NOT NULL) AS reasons
  FROM anomaly_log)
SELECT ts, source, metric, value, zscore, mean, std, threshold, dow, hour, minute, inserted_at,
       reasons, len(reasons) = 0 AS valid
FROM v
