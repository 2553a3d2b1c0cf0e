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
)
SELECT installation_id,
       CASE WHEN NOT census_null AND len(list_filter(v, lambda x: x IS NULL)) = 0 THEN v END AS vector,
       CASE WHEN NOT census_null THEN CAST(len(list_filter(v, lambda x: x IS NULL)) AS INTEGER) END AS bad_fields
FROM parsed
