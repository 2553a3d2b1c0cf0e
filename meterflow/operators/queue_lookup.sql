SELECT DISTINCT installation_id
FROM (SELECT unnest(needs_macro_correlations) AS installation_id FROM stage_control)
WHERE installation_id IS NOT NULL
