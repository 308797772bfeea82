-- Highest version per key; the latest arrival breaks ties between duplicates.
SELECT ts, source, metric, value, ukey, version, inserted_at FROM measurement_log
QUALIFY row_number() OVER (PARTITION BY ukey ORDER BY version DESC, inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1
