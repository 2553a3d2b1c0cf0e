SELECT doc_id, installation_id, loaded_at
FROM meter_docs
WHERE installation_id IN (23001, 23002, 23003)
