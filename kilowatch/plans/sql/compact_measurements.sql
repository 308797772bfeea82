-- Newest row of every (ukey, version).
SELECT ts, source, metric, value, ukey, version, inserted_at FROM measurement_log
QUALIFY row_number() OVER (PARTITION BY ukey, version ORDER BY inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1
