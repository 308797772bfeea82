-- Mean output per zone, day and energy source, and its share of the zone's sum.
WITH latest AS (
  SELECT * FROM measurement_log
  QUALIFY row_number() OVER (PARTITION BY ukey ORDER BY version DESC, inserted_at DESC, ts DESC, source ASC NULLS FIRST, metric ASC NULLS FIRST, value DESC NULLS LAST) = 1
), ranked AS (
  SELECT ukey ->> '$.perimetre' AS zone, metric, date_trunc('second', ts) AS moment, value,
         CASE ukey ->> '$.nature' WHEN 'Données définitives' THEN 0 WHEN 'Données consolidées' THEN 1 ELSE 2 END AS nature_rank
  FROM latest WHERE isfinite(value) AND ukey ->> '$.perimetre' IS NOT NULL
), best AS (
  SELECT * FROM ranked QUALIFY nature_rank = min(nature_rank) OVER (PARTITION BY zone, metric, moment)
), hourly AS (
  SELECT zone, metric, date_trunc('hour', moment) AS hour_start, avg(value) AS value FROM best GROUP BY ALL
), days AS (
  SELECT zone, hour_start::DATE AS data_day, metric, count(*) AS hours, avg(value) AS mean_output FROM hourly
  WHERE metric IN ('fioul', 'charbon', 'gaz', 'nucleaire', 'eolien', 'solaire', 'hydraulique', 'bioenergies') GROUP BY ALL
)
SELECT *, CASE WHEN sum(mean_output) OVER day > 0 THEN mean_output / sum(mean_output) OVER day END AS share FROM days WINDOW day AS (PARTITION BY zone, data_day)
