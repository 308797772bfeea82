-- Revisions per day and metric of each key's latest row.
WITH l AS (SELECT * FROM measurement_log QUALIFY row_number() OVER (PARTITION BY ukey ORDER BY version DESC, inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1),
k AS (SELECT ukey, max(version) AS max_version, count(DISTINCT version) AS versions FROM measurement_log GROUP BY ukey)
SELECT CAST(l.ts AT TIME ZONE 'UTC' AS DATE) AS data_day, l.metric, count(*) AS keys,
       count_if(k.max_version > 1) AS revised_keys, max(k.max_version) AS max_version,
       count_if(l.value IS NULL) AS erased_keys, sum(k.versions)::BIGINT AS versions
FROM l JOIN k USING (ukey) GROUP BY ALL
