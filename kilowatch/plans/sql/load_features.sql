-- Lags and trailing statistics of each zone's hourly load, by clock time.
WITH latest AS (
  SELECT * FROM measurement_log
  QUALIFY row_number() OVER (PARTITION BY ukey ORDER BY version DESC, inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1
), ranked AS (
  SELECT ukey ->> '$.perimetre' AS zone, metric, date_trunc('second', ts) AS moment, value,
         CASE ukey ->> '$.nature' WHEN 'Données définitives' THEN 0 WHEN 'Données consolidées' THEN 1 ELSE 2 END AS nature_rank
  FROM latest WHERE isfinite(value) AND ukey ->> '$.perimetre' IS NOT NULL
), best AS (
  SELECT * FROM ranked QUALIFY nature_rank = min(nature_rank) OVER (PARTITION BY zone, metric, moment)
), hourly AS (
  SELECT zone, metric, date_trunc('hour', moment) AS hour_start, avg(value) AS value FROM best GROUP BY ALL
), loads AS (SELECT zone, hour_start, value AS load FROM hourly WHERE metric = 'consommation')
SELECT l.zone, l.hour_start, l.load, (isodow(l.hour_start) - 1)::INT AS dow, hour(l.hour_start)::INT AS hour,
       max(p.load) FILTER (p.hour_start = l.hour_start - INTERVAL 1 HOUR) AS lag_1h,
       max(p.load) FILTER (p.hour_start = l.hour_start - INTERVAL 24 HOUR) AS lag_24h,
       max(p.load) FILTER (p.hour_start = l.hour_start - INTERVAL 168 HOUR) AS lag_168h,
       avg(p.load) FILTER (p.hour_start >= l.hour_start - INTERVAL 24 HOUR) AS mean_24h,
       stddev_samp(p.load) FILTER (p.hour_start >= l.hour_start - INTERVAL 24 HOUR) AS std_24h,
       avg(p.load) AS mean_168h
FROM loads l LEFT JOIN loads p ON p.zone = l.zone AND p.hour_start < l.hour_start AND p.hour_start >= l.hour_start - INTERVAL 168 HOUR
GROUP BY ALL
