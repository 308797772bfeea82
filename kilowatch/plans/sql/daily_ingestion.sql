-- Latest rows per day, source and metric with first and last arrival.
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS data_day, source, metric, count(*) AS rows_ingested,
       min(inserted_at) AS first_ingested_at, max(inserted_at) AS last_ingested_at
FROM (SELECT * FROM measurement_log QUALIFY row_number() OVER (PARTITION BY ukey ORDER BY version DESC, inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1) GROUP BY ALL
