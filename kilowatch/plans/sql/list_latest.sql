-- Latest 100 rows of the latest view by event time.
SELECT ts, source, metric, value, ukey, version, inserted_at FROM (SELECT * FROM measurement_log QUALIFY row_number() OVER (PARTITION BY ukey ORDER BY version DESC, inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1)
ORDER BY ts DESC, ukey LIMIT 100
