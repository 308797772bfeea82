-- Versions of the received readings written per storage month.
WITH k AS (
  SELECT seq, ts, source, metric, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, received_at,
         to_json({'date': strftime(ts AT TIME ZONE 'UTC', '%Y%m%d'), 'metric': metric, 'nature': nature, 'perimetre': perimetre, 'time': strftime(ts AT TIME ZONE 'UTC', '%H:%M:%S')}) AS ukey
  FROM reading_batches
  WHERE ts IS NOT NULL AND source IS NOT NULL AND metric IS NOT NULL AND perimetre IS NOT NULL AND nature IS NOT NULL),
st AS (SELECT ukey, value AS sv, version AS sver FROM (SELECT * FROM measurement_log QUALIFY row_number() OVER (PARTITION BY ukey ORDER BY version DESC, inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1)),
w AS (
  SELECT k.*, st.sv, st.sver,
         CASE WHEN row_number() OVER win = 1 THEN st.sv ELSE lag(k.value) OVER win END AS prev
  FROM k LEFT JOIN st USING (ukey)
  WINDOW win AS (PARTITION BY ukey ORDER BY seq)),
c AS (SELECT *, value IS DISTINCT FROM prev AS changed FROM w),
v AS (
  SELECT ts, source, metric, value, ukey,
         coalesce(sver, 0) + sum(changed::BIGINT) OVER (PARTITION BY ukey ORDER BY seq ROWS UNBOUNDED PRECEDING) AS version,
         TIMESTAMPTZ '2024-05-01 00:00:00+00' AS inserted_at, received_at, changed
  FROM c)
SELECT (year(ts AT TIME ZONE 'UTC') * 100 + month(ts AT TIME ZONE 'UTC'))::INTEGER AS month, count(*) AS rows
FROM v WHERE changed GROUP BY 1
