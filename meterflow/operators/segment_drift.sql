WITH last AS (
    SELECT run, installation_id, arg_max(coalesce(consumption_cluster, -1), written_at) AS cluster
    FROM segment_history GROUP BY run, installation_id
), runs AS (
    SELECT run, (SELECT max(p.run) FROM segment_history p WHERE p.run < r.run) AS previous_run
    FROM (SELECT DISTINCT run FROM segment_history) r
), forms AS (
    SELECT lower(trim(commune)) AS k, trim(commune) AS form,
           row_number() OVER (PARTITION BY lower(trim(commune)) ORDER BY count(*) DESC, trim(commune)) AS place
    FROM installations WHERE commune IS NOT NULL GROUP BY 1, 2
)
SELECT b.run, r.previous_run, f.form AS commune, count(*) AS compared,
       count(*) FILTER (WHERE a.cluster <> b.cluster) AS changed,
       count(*) FILTER (WHERE a.cluster <> b.cluster) / count(*) AS share
FROM last b
JOIN runs r ON r.run = b.run
JOIN last a ON a.run = r.previous_run AND a.installation_id = b.installation_id
LEFT JOIN installations i ON i.installation_id = b.installation_id
LEFT JOIN forms f ON f.k = lower(trim(i.commune)) AND f.place = 1
WHERE a.cluster >= 0 AND b.cluster >= 0
GROUP BY b.run, r.previous_run, f.form
