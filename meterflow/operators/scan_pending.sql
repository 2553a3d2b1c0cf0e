WITH pending AS (
    SELECT DISTINCT installation_id
    FROM (SELECT unnest(needs_interpolation) AS installation_id FROM stage_control)
    WHERE installation_id IS NOT NULL
), current AS (
    SELECT installation_id, doc_id, readings, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY installation_id ORDER BY loaded_at DESC, doc_id DESC) AS rn
          FROM meter_docs WHERE installation_id IS NOT NULL)
    WHERE rn = 1
)
SELECT installation_id, doc_id, readings, loaded_at FROM current
WHERE installation_id IN (SELECT installation_id FROM pending)
