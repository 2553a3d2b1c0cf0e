WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY installation_id ORDER BY loaded_at DESC, doc_id DESC) AS rn,
           count(*) OVER (PARTITION BY installation_id) AS versions
    FROM meter_docs
    WHERE installation_id IS NOT NULL
)
SELECT installation_id, doc_id, readings, loaded_at, lower(trim(source)) AS source, versions
FROM ranked
WHERE rn = 1
