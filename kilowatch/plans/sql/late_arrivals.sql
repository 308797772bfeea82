-- Compacted versions arriving two or more calendar days after their event day.
WITH c AS (SELECT * FROM measurement_log QUALIFY row_number() OVER (PARTITION BY ukey, version ORDER BY inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1),
d AS (SELECT *, date_diff('day', CAST(ts AT TIME ZONE 'UTC' AS DATE), CAST(inserted_at AT TIME ZONE 'UTC' AS DATE))::INTEGER AS days_late FROM c)
SELECT ukey, version, ts, source, metric, value, inserted_at, days_late FROM d WHERE days_late >= 2
