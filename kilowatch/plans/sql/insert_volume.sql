-- Rows per arrival instant in the first week of March 2024.
SELECT inserted_at, count(*) AS n FROM measurement_log
WHERE inserted_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND inserted_at <= TIMESTAMPTZ '2024-03-08 00:00:00+00'
GROUP BY inserted_at ORDER BY inserted_at
