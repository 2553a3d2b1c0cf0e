SELECT doc_id, CAST(len(needs_interpolation) AS INTEGER) AS pending
FROM stage_control
WHERE len(needs_interpolation) > 0
