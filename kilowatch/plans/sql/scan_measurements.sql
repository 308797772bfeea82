-- Staging view: every row of the log, seven columns.
SELECT ts, source, metric, value, ukey, version, inserted_at FROM measurement_log
