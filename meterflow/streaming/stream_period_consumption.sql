WITH clean AS (
    SELECT DISTINCT installation_id, period, read_at, reading, channel, ingested_at, note
    FROM meter_reads
    WHERE installation_id IS NOT NULL AND reading IS NOT NULL AND reading >= 0 AND period BETWEEN 1 AND 96
      AND NOT coalesce(ingested_at > CAST(date_add(DATE '2015-02-01', INTERVAL (period - 1) MONTH) AS TIMESTAMPTZ) + INTERVAL 30 DAY, false)
), winners AS (
    SELECT installation_id, period, arg_max(reading, (read_at, reading)) AS reading, count(*) AS reads
    FROM clean GROUP BY installation_id, period
), series AS (
    SELECT installation_id,
           list_transform(range(1, 97), lambda p: coalesce(map_extract_value(map_from_entries(list((period, reading))), p), -1))
               AS readings,
           sum(reads)::BIGINT AS reads
    FROM winners GROUP BY installation_id
)
SELECT a.installation_id, CAST(a.period AS INTEGER) AS period, a.reading - b.reading AS consumption
FROM winners a JOIN winners b ON b.installation_id = a.installation_id AND b.period = a.period - 1
