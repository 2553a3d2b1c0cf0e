WITH entries AS (
    SELECT doc_id, 1 AS stage, needs_interpolation AS ids FROM stage_control
    UNION ALL SELECT doc_id, 2, needs_macro_correlations FROM stage_control
    UNION ALL SELECT doc_id, 3, needs_consumption_classification FROM stage_control
    UNION ALL SELECT doc_id, 4, needs_census_classification FROM stage_control
), queue AS (
    SELECT stage, installation_id, count(DISTINCT doc_id) AS docs
    FROM (SELECT doc_id, stage, unnest(ids) AS installation_id FROM entries)
    WHERE installation_id IS NOT NULL
    GROUP BY stage, installation_id
)
SELECT CAST(stage AS INTEGER) AS stage, installation_id, docs
FROM queue
WHERE (stage < 4 AND installation_id NOT IN (SELECT installation_id FROM meter_docs WHERE installation_id IS NOT NULL))
   OR (stage = 4 AND installation_id NOT IN (SELECT installation_id FROM installations))
