-- Each keyed reading with its key's latest stored value and version.
WITH k AS (
  SELECT seq, to_json({'date': strftime(ts AT TIME ZONE 'UTC', '%Y%m%d'), 'metric': metric, 'nature': nature, 'perimetre': perimetre, 'time': strftime(ts AT TIME ZONE 'UTC', '%H:%M:%S')}) AS ukey
  FROM reading_batches
  WHERE ts IS NOT NULL AND metric IS NOT NULL AND nature IS NOT NULL AND perimetre IS NOT NULL),
st AS (SELECT ukey, value AS stored_value, version AS stored_version FROM (SELECT * FROM measurement_log QUALIFY row_number() OVER (PARTITION BY ukey ORDER BY version DESC, inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1))
SELECT seq, ukey, stored_value, stored_version FROM k LEFT JOIN st USING (ukey)
