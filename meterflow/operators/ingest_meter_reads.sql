SELECT installation_id, period, read_at, reading, lower(trim(channel)) AS channel, ingested_at, note
FROM (SELECT DISTINCT installation_id, period, read_at, reading, channel, ingested_at, note FROM meter_reads)
WHERE installation_id IS NOT NULL AND reading IS NOT NULL AND reading >= 0 AND period BETWEEN 1 AND 96
