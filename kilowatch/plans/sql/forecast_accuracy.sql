-- Daily forecast error against load per source and horizon, from latest values.
WITH l AS (SELECT *, json_extract_string(ukey, '$.nature') AS nature FROM (SELECT * FROM measurement_log QUALIFY row_number() OVER (PARTITION BY ukey ORDER BY version DESC, inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1)),
ld AS (SELECT ts, source, nature, value AS load FROM l WHERE metric = 'consommation' AND value IS NOT NULL),
fc AS (SELECT ts, source, nature, metric AS horizon, value AS forecast FROM l
       WHERE metric IN ('prevision_j', 'prevision_j1') AND value IS NOT NULL)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS data_day, source, horizon, count(*) AS pairs,
       avg(abs(forecast - load)) AS mae, avg(forecast - load) AS bias,
       avg(CASE WHEN load <> 0 THEN abs(forecast - load) / abs(load) END) AS mape
FROM ld JOIN fc USING (ts, source, nature) GROUP BY ALL
