-- Latest view from the versions that had arrived by 2024-03-01T00:00:00Z.
SELECT ts, source, metric, value, ukey, version, inserted_at FROM measurement_log
WHERE inserted_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY ukey ORDER BY version DESC, inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1
