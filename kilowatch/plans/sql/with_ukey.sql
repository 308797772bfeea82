-- Business key of every reading that has its key parts.
SELECT seq, to_json({'date': strftime(ts AT TIME ZONE 'UTC', '%Y%m%d'), 'metric': metric, 'nature': nature, 'perimetre': perimetre, 'time': strftime(ts AT TIME ZONE 'UTC', '%H:%M:%S')}) AS ukey
FROM reading_batches
WHERE ts IS NOT NULL AND metric IS NOT NULL AND nature IS NOT NULL AND perimetre IS NOT NULL
