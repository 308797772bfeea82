-- Anomalies of a series at most 24 hours apart form one alert.
WITH points AS (
  SELECT source, metric, ts, max(zscore) AS highest, min(zscore) AS lowest
  FROM anomaly_log
  WHERE ts IS NOT NULL AND source IS NOT NULL AND metric IS NOT NULL AND mean IS NOT NULL AND std IS NOT NULL
    AND threshold IS NOT NULL AND NOT isnan(zscore)
    AND dow BETWEEN 0 AND 6 AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
  GROUP BY ALL),
steps AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY source, metric ORDER BY ts) > INTERVAL 24 HOUR, true) AS opens
  FROM points),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source, metric ORDER BY ts) AS alert FROM steps)
SELECT source, metric, min(ts) AS opened_at, max(ts) AS last_at, count(*) AS anomalies,
       CASE WHEN max(highest) >= -min(lowest) THEN max(highest) ELSE min(lowest) END AS peak_zscore
FROM numbered
GROUP BY source, metric, alert
