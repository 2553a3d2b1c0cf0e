SELECT installation_id, period, read_at, reading, ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(CAST(date_add(DATE '2015-02-01', INTERVAL (period - 1) MONTH) AS TIMESTAMPTZ) + INTERVAL 30 DAY))
                  / 86400000000) AS INTEGER) AS days_late
FROM (SELECT DISTINCT * FROM meter_reads)
WHERE coalesce(ingested_at > CAST(date_add(DATE '2015-02-01', INTERVAL (period - 1) MONTH) AS TIMESTAMPTZ) + INTERVAL 30 DAY, false)
