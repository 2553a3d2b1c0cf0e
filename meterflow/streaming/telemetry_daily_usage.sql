WITH t AS (
    SELECT DISTINCT installation_id, period, read_at, reading, channel, ingested_at, note, CAST(read_at AS DATE) AS day
    FROM meter_reads
    WHERE lower(trim(channel)) = 'telemetry' AND installation_id IS NOT NULL AND reading >= 0
), kept AS (
    SELECT * FROM t WHERE ingested_at <= CAST(day + 1 AS TIMESTAMPTZ) + INTERVAL 2 DAY
)
SELECT installation_id, day, count(*) AS reads,
       arg_min(reading, (read_at, -reading)) AS first_reading,
       arg_max(reading, (read_at, reading)) AS last_reading,
       arg_max(reading, (read_at, reading)) - arg_min(reading, (read_at, -reading)) AS usage
FROM kept GROUP BY installation_id, day
