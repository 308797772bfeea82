-- Rows whose source differs from the zone inside their key.
WITH r AS (SELECT source, ukey, json_extract_string(ukey, '$.perimetre') AS perimetre FROM measurement_log)
SELECT source, perimetre, count(*) AS rows, count(DISTINCT ukey) AS keys
FROM r WHERE source IS DISTINCT FROM perimetre GROUP BY source, perimetre
