SELECT installation_id,
       count(*) AS versions,
       min(loaded_at) AS first_loaded,
       max(loaded_at) AS last_loaded,
       count(DISTINCT coalesce(CAST(readings AS VARCHAR), '<null>')) > 1 AS differ
FROM meter_docs
WHERE installation_id IS NOT NULL
GROUP BY installation_id
HAVING count(*) >= 2
