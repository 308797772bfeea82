-- NULL counts per column of the raw log and of the latest view.
WITH l AS (SELECT * FROM measurement_log QUALIFY row_number() OVER (PARTITION BY ukey ORDER BY version DESC, inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1),
a AS (
  SELECT 'staging' AS model, count(*) AS rows, count_if(ts IS NULL) AS ts, count_if(source IS NULL) AS source,
         count_if(metric IS NULL) AS metric, count_if(value IS NULL) AS value, count_if(ukey IS NULL) AS ukey,
         count_if(version IS NULL) AS version, count_if(inserted_at IS NULL) AS inserted_at
  FROM measurement_log
  UNION ALL
  SELECT 'latest', count(*), count_if(ts IS NULL), count_if(source IS NULL), count_if(metric IS NULL),
         count_if(value IS NULL), count_if(ukey IS NULL), count_if(version IS NULL), count_if(inserted_at IS NULL)
  FROM l)
SELECT model, column_name, nulls, rows
FROM a UNPIVOT (nulls FOR column_name IN (ts, source, metric, value, ukey, version, inserted_at))
