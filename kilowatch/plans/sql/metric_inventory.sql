-- Catalogue of stored metrics.
SELECT metric, count(*) AS rows, count(DISTINCT ukey) AS keys, count(DISTINCT source) AS sources,
       min(ts) AS first_ts, max(ts) AS last_ts, count_if(value IS NULL) AS null_values, max(version) AS max_version
FROM measurement_log GROUP BY metric
