-- Ingest-worker lines mentioning 'rejected' in February 2024, newest first.
SELECT container, collected_at, line FROM service_logs
WHERE container = 'ingest-worker' AND contains(line, 'rejected')
  AND collected_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND collected_at <= TIMESTAMPTZ '2024-02-29 23:59:59+00'
ORDER BY collected_at DESC
