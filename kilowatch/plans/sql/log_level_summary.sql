-- Lines per container, day and level.
SELECT container, CAST(collected_at AT TIME ZONE 'UTC' AS DATE) AS day,
       nullif(regexp_extract(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} (\S+)', 1), '') AS level, count(*) AS lines
FROM service_logs GROUP BY ALL
