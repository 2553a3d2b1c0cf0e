WITH clean AS (
    SELECT DISTINCT installation_id, period, read_at, reading, channel, ingested_at, note
    FROM meter_reads
    WHERE installation_id IS NOT NULL AND reading IS NOT NULL AND reading >= 0 AND period BETWEEN 1 AND 96
), per_period AS (
    SELECT installation_id, period, count(*) AS n, count(DISTINCT read_at) AS times
    FROM clean
    GROUP BY installation_id, period
)
SELECT installation_id,
       CAST(count(*) AS INTEGER) AS periods,
       CAST(96 - count(*) AS INTEGER) AS missing,
       sum(n)::BIGINT AS reads,
       CAST(count(*) FILTER (WHERE times >= 2) AS INTEGER) AS corrected
FROM per_period
GROUP BY installation_id
