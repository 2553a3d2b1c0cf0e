SELECT doc_id, installation_id
FROM meter_docs
WHERE installation_id IS NOT NULL
