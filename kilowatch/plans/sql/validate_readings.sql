-- Required reading fields that are NULL, in order.
WITH v AS (
  SELECT seq, list_filter([
      CASE WHEN ts IS NULL THEN 'ts' END, CASE WHEN source IS NULL THEN 'source' END,
      CASE WHEN metric IS NULL THEN 'metric' END, CASE WHEN perimetre IS NULL THEN 'perimetre' END,
      CASE WHEN nature IS NULL THEN 'nature' END], lambda x: x IS NOT NULL) AS reasons
  FROM reading_batches)
SELECT seq, len(reasons) = 0 AS valid, reasons FROM v
