-- ERROR lines with the traceback lines collected with them.
WITH lv AS (SELECT *, nullif(regexp_extract(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} (\S+)', 1), '') AS level FROM service_logs),
tr AS (
  SELECT container, collected_at, count(*) AS trace_lines,
         min(nullif(regexp_extract(line, '^((?:[A-Za-z_][A-Za-z0-9_.]*)?(?:Error|Exception)): ', 1), '')) AS exception
  FROM lv WHERE level IS NULL AND trim(line) <> '' GROUP BY container, collected_at),
er AS (
  SELECT container, collected_at,
         nullif(regexp_extract(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} \S+ (\S+)', 1), '') AS logger,
         CASE WHEN regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} \S+ \S+ ')
              THEN regexp_extract(line, '(?s)^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} \S+ \S+ (.*)$', 1) END AS message
  FROM lv WHERE level = 'ERROR')
SELECT er.container, er.collected_at, logger, message, coalesce(trace_lines, 0) AS trace_lines, exception
FROM er LEFT JOIN tr USING (container, collected_at)
