WITH current AS (
    SELECT installation_id, readings
    FROM (SELECT *, row_number() OVER (PARTITION BY installation_id ORDER BY loaded_at DESC, doc_id DESC) AS rn
          FROM meter_docs WHERE installation_id IS NOT NULL)
    WHERE rn = 1
), clean AS (
    SELECT DISTINCT installation_id, period, read_at, reading, channel, ingested_at, note
    FROM meter_reads
    WHERE installation_id IS NOT NULL AND reading IS NOT NULL AND reading >= 0 AND period BETWEEN 1 AND 96
), winners AS (
    SELECT installation_id, period, arg_max(reading, (read_at, reading)) AS reading
    FROM clean GROUP BY installation_id, period
), pairs AS (
    SELECT c.installation_id, w.period, c.readings[w.period + 1] AS doc_value, w.reading AS read_value
    FROM current c JOIN winners w ON w.installation_id = c.installation_id
), compared AS (
    SELECT installation_id, abs(doc_value - read_value) AS diff
    FROM pairs WHERE doc_value IS NOT NULL AND doc_value <> -1
)
SELECT c.installation_id,
       CAST(count(x.diff) AS INTEGER) AS compared,
       CAST(count(x.diff) FILTER (WHERE x.diff = 0) AS INTEGER) AS equal,
       max(x.diff) AS max_abs_diff
FROM current c
JOIN (SELECT DISTINCT installation_id FROM winners) s ON s.installation_id = c.installation_id
LEFT JOIN compared x ON x.installation_id = c.installation_id
GROUP BY c.installation_id
