-- Keys whose versions break the log's rules: duplicate or missing versions, unchanged steps
-- between adjacent compacted versions, a NULL lowest version, or timestamps that drift.
WITH c AS (
    SELECT * FROM measurement_log
    QUALIFY row_number() OVER (PARTITION BY ukey, version ORDER BY inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1
), steps AS (
    SELECT ukey, version, value,
           lag(version) OVER w IS NOT NULL AND value IS NOT DISTINCT FROM lag(value) OVER w AS same,
           row_number() OVER w = 1 AND value IS NULL AS null_first
    FROM c WINDOW w AS (PARTITION BY ukey ORDER BY version)
), per_version AS (
    SELECT ukey, version, count(*) AS copies FROM measurement_log GROUP BY ukey, version
), per_key AS (
    SELECT p.ukey,
           sum(p.copies)::BIGINT AS n_rows,
           count(*)::BIGINT AS n_versions,
           max(p.version)::BIGINT AS max_version,
           count(*) FILTER (WHERE p.copies > 1)::BIGINT AS duplicate_versions,
           count(*) FILTER (WHERE s.same)::BIGINT AS unchanged_steps,
           bool_or(s.null_first) AS null_first
    FROM per_version p JOIN steps s USING (ukey, version)
    GROUP BY p.ukey
), spread AS (
    SELECT ukey, (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000 AS ts_spread_ms
    FROM measurement_log GROUP BY ukey
)
SELECT k.ukey, n_rows, n_versions, max_version, duplicate_versions,
       max_version - n_versions AS gaps, unchanged_steps, null_first, ts_spread_ms
FROM per_key k JOIN spread USING (ukey)
WHERE duplicate_versions > 0 OR max_version - n_versions > 0 OR unchanged_steps > 0 OR ts_spread_ms > 0 OR null_first
