SELECT doc_id,
       installation_id,
       CAST(len(readings) AS INTEGER) AS n,
       CAST(len(list_filter(readings, lambda x: x IS NULL OR x = -1)) AS INTEGER) AS gaps,
       CASE WHEN readings IS NULL THEN 'missing'
            WHEN len(readings) < 96 THEN 'too_short'
            WHEN len(list_filter(readings, lambda x: x IS NULL OR x = -1)) = len(readings) THEN 'all_missing'
            ELSE 'valid' END AS status
FROM meter_docs
