WITH copies AS (
    SELECT installation_id, period, read_at, reading, channel, ingested_at, note, count(*) AS n
    FROM meter_reads
    GROUP BY ALL
)
SELECT lower(trim(channel)) AS channel,
       sum(n)::BIGINT AS rows,
       sum(n - 1)::BIGINT AS repeats,
       sum(CASE WHEN reading IS NULL OR reading < 0 THEN n ELSE 0 END)::BIGINT AS no_reading,
       sum(CASE WHEN ingested_at > read_at + INTERVAL 30 DAY THEN n ELSE 0 END)::BIGINT AS late
FROM copies
GROUP BY lower(trim(channel))
