-- Valid delivered anomalies with their storage month.
SELECT ts, source, metric, value, zscore, mean, std, threshold, dow, hour, minute, inserted_at,
       (year(ts AT TIME ZONE 'UTC') * 100 + month(ts AT TIME ZONE 'UTC'))::INTEGER AS month
FROM anomaly_log
WHERE ts IS NOT NULL AND source IS NOT NULL AND metric IS NOT NULL AND zscore IS NOT NULL AND mean IS NOT NULL
  AND std IS NOT NULL AND threshold IS NOT NULL AND dow BETWEEN 0 AND 6 AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
