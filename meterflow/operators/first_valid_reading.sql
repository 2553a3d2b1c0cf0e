WITH current AS (
    SELECT installation_id, readings
    FROM (SELECT *, row_number() OVER (PARTITION BY installation_id ORDER BY loaded_at DESC, doc_id DESC) AS rn
          FROM meter_docs WHERE installation_id IS NOT NULL)
    WHERE rn = 1
), elements AS (
    SELECT installation_id, unnest(range(len(readings))) AS pos, unnest(readings) AS value
    FROM current
    WHERE readings IS NOT NULL AND len(readings) > 0
)
SELECT installation_id, CAST(min(pos) AS INTEGER) AS pos, arg_min(value, pos) AS value
FROM elements
WHERE value IS NOT NULL AND value <> -1
GROUP BY installation_id
