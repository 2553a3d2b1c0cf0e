SELECT DISTINCT installation_id
FROM (SELECT unnest(needs_interpolation) AS installation_id FROM stage_control WHERE len(needs_interpolation) > 0)
WHERE installation_id IS NOT NULL
