WITH current AS (
    SELECT installation_id, readings
    FROM (SELECT *, row_number() OVER (PARTITION BY installation_id ORDER BY loaded_at DESC, doc_id DESC) AS rn
          FROM meter_docs WHERE installation_id IS NOT NULL)
    WHERE rn = 1
), elements AS (
    SELECT installation_id, unnest(range(len(readings))) AS pos, unnest(readings) AS value
    FROM current
    WHERE readings IS NOT NULL AND len(readings) > 0
), anchored AS (
    SELECT installation_id, pos, value,
           max(CASE WHEN value IS NOT NULL AND value <> -1 THEN pos END)
               OVER (PARTITION BY installation_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_pos,
           min(CASE WHEN value IS NOT NULL AND value <> -1 THEN pos END)
               OVER (PARTITION BY installation_id ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_pos
    FROM elements
), valued AS (
    SELECT a.installation_id, a.pos, a.prev_pos, a.next_pos, p.value AS prev_value, n.value AS next_value
    FROM anchored a
    JOIN elements p ON p.installation_id = a.installation_id AND p.pos = a.prev_pos
    JOIN elements n ON n.installation_id = a.installation_id AND n.pos = a.next_pos
    WHERE a.value IS NULL OR a.value = -1
)
SELECT installation_id, CAST(pos AS INTEGER) AS pos,
       CAST(round_even(prev_value + CAST((next_value - prev_value) * (pos - prev_pos) AS DOUBLE) / (next_pos - prev_pos), 0)
            AS BIGINT) AS value
FROM valued
