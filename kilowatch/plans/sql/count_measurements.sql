-- Stored rows and the empty-store flag.
SELECT count(*)::BIGINT AS total, count(*) = 0 AS empty FROM measurement_log
