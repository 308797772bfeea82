-- Instants where natures disagree on the latest value.
WITH l AS (SELECT * FROM measurement_log QUALIFY row_number() OVER (PARTITION BY ukey ORDER BY version DESC, inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1)
SELECT ts, source, metric, count(DISTINCT json_extract_string(ukey, '$.nature')) AS natures,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM l GROUP BY ts, source, metric
HAVING count(DISTINCT json_extract_string(ukey, '$.nature')) > 1 AND count(DISTINCT value) > 1
