WITH entries AS (
    SELECT doc_id, 1 AS stage, needs_interpolation AS ids FROM stage_control
    UNION ALL SELECT doc_id, 2, needs_macro_correlations FROM stage_control
    UNION ALL SELECT doc_id, 3, needs_consumption_classification FROM stage_control
    UNION ALL SELECT doc_id, 4, needs_census_classification FROM stage_control
), listed AS (
    SELECT stage,
           sum(coalesce(len(list_filter(ids, lambda x: x IS NOT NULL)), 0))::BIGINT AS listed,
           count(*) FILTER (WHERE len(ids) > 0) AS documents
    FROM entries GROUP BY stage
), queue AS (
    SELECT DISTINCT stage, unnest(ids) AS installation_id FROM entries
), known AS (
    SELECT q.stage, count(*) AS distinct_ids,
           count(*) FILTER (WHERE q.installation_id IN (SELECT installation_id FROM meter_docs WHERE installation_id IS NOT NULL)) AS known
    FROM queue q WHERE q.installation_id IS NOT NULL GROUP BY q.stage
)
SELECT CAST(l.stage AS INTEGER) AS stage, l.listed, coalesce(k.distinct_ids, 0)::BIGINT AS "distinct",
       coalesce(k.known, 0)::BIGINT AS known, l.documents::BIGINT AS documents
FROM listed l LEFT JOIN known k ON k.stage = l.stage
