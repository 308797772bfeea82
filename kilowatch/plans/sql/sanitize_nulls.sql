-- NaN readings become NULL.
SELECT seq, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM reading_batches
