-- Filled quarter-hour slots and off-cadence rows per day and series of the latest view.
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS data_day, source, metric,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN epoch_us(ts) // 900000000 END) AS slots_filled,
       96::INTEGER AS slots_expected,
       count_if(epoch_us(ts) % 900000000 <> 0) AS off_cadence
FROM (SELECT * FROM measurement_log QUALIFY row_number() OVER (PARTITION BY ukey ORDER BY version DESC, inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1) GROUP BY ALL
