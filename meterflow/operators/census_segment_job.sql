WITH fields AS (
    SELECT installation_id, census IS NULL AS census_null,
           [census.households, census.age_15_64, census.men, census.indigenous, census.immigrants,
            census.acceptable_materials, census.house, census.apartment, census.wall_masonry, census.wall_concrete,
            census.roof_concrete, census.roof_metal] AS raw
    FROM installations
), parsed AS (
    SELECT installation_id, census_null,
           list_transform(raw, lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                          AND isfinite(TRY_CAST(trim(t) AS DOUBLE))
                                         THEN TRY_CAST(trim(t) AS DOUBLE) END) AS v
    FROM fields
), checked AS (
    SELECT installation_id, v,
           CASE WHEN census_null THEN 'missing'
                WHEN len(list_filter(v, lambda x: x IS NULL)) > 0 THEN 'invalid_features'
                ELSE 'ok' END AS status
    FROM parsed
), medoid_values AS (
    SELECT line_no, feature, CAST(replace(value, ',', '.') AS DOUBLE) AS m FROM medoids WHERE model = 'census'
), positions AS (
    SELECT * FROM (VALUES ('households', 1), ('age_15_64', 2), ('men', 3), ('indigenous', 4), ('immigrants', 5),
        ('acceptable_materials', 6), ('house', 7), ('apartment', 8), ('wall_masonry', 9), ('wall_concrete', 10),
        ('roof_concrete', 11), ('roof_metal', 12)) AS t(feature, idx)
), distances AS (
    SELECT c.installation_id, mv.line_no, sum(abs(c.v[p.idx] - mv.m)) AS distance
    FROM checked c CROSS JOIN medoid_values mv JOIN positions p ON p.feature = mv.feature
    WHERE c.status = 'ok'
    GROUP BY c.installation_id, mv.line_no
), best AS (
    SELECT installation_id, arg_min(line_no, (distance, line_no)) AS cluster, min(distance) AS distance
    FROM distances GROUP BY installation_id
)
SELECT c.installation_id, c.status, CAST(b.cluster AS INTEGER) AS cluster, b.distance
FROM checked c LEFT JOIN best b ON b.installation_id = c.installation_id
