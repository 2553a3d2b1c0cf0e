WITH RECURSIVE rclean AS (
    SELECT DISTINCT installation_id, period, read_at, reading, channel, ingested_at, note
    FROM meter_reads
    WHERE installation_id IS NOT NULL AND reading IS NOT NULL AND reading >= 0 AND period BETWEEN 1 AND 96
), rwinners AS (
    SELECT installation_id, period, arg_max(reading, (read_at, reading)) AS reading, count(*) AS reads
    FROM rclean GROUP BY installation_id, period
), hot AS (
    SELECT installation_id,
           list_transform(range(1, 97), lambda p: coalesce(map_extract_value(map_from_entries(list((period, reading))), p), -1))
               AS readings,
           sum(reads)::BIGINT AS reads
    FROM rwinners GROUP BY installation_id HAVING sum(reads) > 1000
), current AS (
    SELECT installation_id, NULL::VARCHAR AS doc_id, readings FROM hot
), elems AS (
    SELECT installation_id, pos, value, value IS NOT NULL AND value <> -1 AS known
    FROM (SELECT installation_id, unnest(range(len(readings))) AS pos, unnest(readings) AS value
          FROM current WHERE len(readings) >= 96)
), anchored AS (
    SELECT e.*,
           min(CASE WHEN known THEN pos END) OVER (PARTITION BY installation_id ORDER BY pos
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_pos,
           arg_min(CASE WHEN known THEN value END, CASE WHEN known THEN pos END) OVER (PARTITION BY installation_id) AS first_value
    FROM elems e
), nexts AS (
    SELECT a.*, n.value AS next_value
    FROM anchored a LEFT JOIN elems n ON n.installation_id = a.installation_id AND n.pos = a.next_pos
), fill(installation_id, pos, f) AS (
    SELECT installation_id, pos, CASE WHEN known THEN value ELSE first_value END
    FROM nexts WHERE pos = 0 AND first_value IS NOT NULL
    UNION ALL
    SELECT e.installation_id, e.pos,
           CASE WHEN e.known THEN e.value
                WHEN e.next_pos IS NULL THEN p.f
                ELSE CAST(round_even(p.f + (e.next_value - p.f) / (e.next_pos - e.pos + 1), 0) AS BIGINT) END
    FROM fill p JOIN nexts e ON e.installation_id = p.installation_id AND e.pos = p.pos + 1
), filled AS (
    SELECT installation_id, list(f ORDER BY pos) AS filled FROM fill GROUP BY installation_id
), diffs AS (
    SELECT installation_id, filled,
           list_transform(range(1, len(filled)), lambda k: CAST(filled[k + 1] - filled[k] AS DOUBLE)) AS d
    FROM filled
), stage AS (
    SELECT c.installation_id, c.doc_id, c.readings,
           CASE WHEN c.readings IS NULL THEN 'missing'
                WHEN len(c.readings) < 96 THEN 'too_short'
                WHEN d.filled IS NULL THEN 'all_missing'
                WHEN len(list_filter(d.d, lambda x: x < 0)) > 0 THEN 'negative'
                ELSE 'ok' END AS status,
           d.filled, d.d
    FROM current c LEFT JOIN diffs d ON d.installation_id = c.installation_id
), job AS (
    SELECT installation_id, doc_id, status, readings,
           CASE WHEN status IN ('ok', 'negative') THEN filled END AS filled,
           CASE WHEN status = 'ok' THEN d END AS consumption
    FROM stage
)
SELECT j.installation_id, h.reads, j.status, j.consumption
FROM job j JOIN hot h ON h.installation_id = j.installation_id
