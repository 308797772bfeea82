-- Coverage mart with today 2024-05-02.
WITH l AS (SELECT * FROM measurement_log QUALIFY row_number() OVER (PARTITION BY ukey ORDER BY version DESC, inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1),
d AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS data_day, source, metric, count(*) AS rows_ingested,
         min(inserted_at) AS first_ingested_at, max(inserted_at) AS last_ingested_at
  FROM l GROUP BY ALL),
b AS (SELECT min(data_day) AS lo, greatest(max(data_day), DATE '2024-05-02') AS hi FROM d),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS data_day FROM b WHERE lo IS NOT NULL),
s AS (SELECT DISTINCT source, metric FROM d),
cov AS (
  SELECT days.data_day, s.source, s.metric, coalesce(d.rows_ingested, 0)::BIGINT AS rows_ingested,
         d.first_ingested_at, d.last_ingested_at,
         (coalesce(d.rows_ingested, 0) > 0)::INTEGER AS has_data,
         (coalesce(d.rows_ingested, 0) = 0)::INTEGER AS is_missing_day
  FROM days CROSS JOIN s
  LEFT JOIN d ON d.data_day = days.data_day AND d.source = s.source AND d.metric = s.metric)
SELECT * FROM cov
