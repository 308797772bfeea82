-- Mean per zone, metric and hour of the most settled nature's finite values at each second.
WITH latest AS (
  SELECT * FROM measurement_log
  QUALIFY row_number() OVER (PARTITION BY ukey ORDER BY version DESC, inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1
), ranked AS (
  SELECT ukey ->> '$.perimetre' AS zone, metric, date_trunc('second', ts) AS moment, value,
         CASE ukey ->> '$.nature' WHEN 'Données définitives' THEN 0 WHEN 'Données consolidées' THEN 1 ELSE 2 END AS nature_rank
  FROM latest WHERE isfinite(value) AND ukey ->> '$.perimetre' IS NOT NULL
), best AS (
  SELECT * FROM ranked QUALIFY nature_rank = min(nature_rank) OVER (PARTITION BY zone, metric, moment)
)
SELECT zone, metric, date_trunc('hour', moment) AS hour_start, avg(value) AS value, count(*) AS readings FROM best GROUP BY ALL
