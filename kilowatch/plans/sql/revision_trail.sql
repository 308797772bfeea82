-- Each compacted version with its predecessor's number, value and the delay since it.
WITH c AS (SELECT * FROM measurement_log QUALIFY row_number() OVER (PARTITION BY ukey, version ORDER BY inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1)
SELECT ukey, version, ts, source, metric, value,
       lag(version) OVER w AS previous_version,
       lag(value) OVER w AS previous_value,
       inserted_at,
       (epoch_us(inserted_at) - epoch_us(lag(inserted_at) OVER w)) / 1e6 AS delay_seconds
FROM c WINDOW w AS (PARTITION BY ukey ORDER BY version)
