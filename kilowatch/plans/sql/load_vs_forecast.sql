-- Largest load and forecasts per instant, latest 1000 instants.
SELECT ts,
       max(value) FILTER (WHERE metric = 'consommation') AS consommation,
       max(value) FILTER (WHERE metric = 'prevision_j') AS prevision_j,
       max(value) FILTER (WHERE metric = 'prevision_j1') AS prevision_j1
FROM measurement_log WHERE value IS NOT NULL
GROUP BY ts ORDER BY ts DESC LIMIT 1000
