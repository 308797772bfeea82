-- One row per delivered anomaly with the scores of its first delivery.
WITH g AS (
  SELECT ts, source, metric, value,
         arg_min({'zscore': zscore, 'mean': mean, 'std': std, 'threshold': threshold, 'dow': dow, 'hour': hour, 'minute': minute}, inserted_at) AS f,
         min(inserted_at) AS first_inserted_at, max(inserted_at) AS last_inserted_at, count(*) AS deliveries
  FROM anomaly_log GROUP BY ts, source, metric, value)
SELECT ts, source, metric, value, f.zscore, f.mean, f.std, f.threshold, f.dow, f.hour, f.minute,
       first_inserted_at, last_inserted_at, deliveries
FROM g
