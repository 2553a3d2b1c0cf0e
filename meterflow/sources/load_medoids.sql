WITH positions AS (
    SELECT * FROM (VALUES
        ('consumption', 'mean', 1), ('consumption', 'std', 2), ('consumption', 'median', 3), ('consumption', 'max', 4),
        ('consumption', 'min', 5), ('consumption', 'unemployment_r', 6), ('consumption', 'cpi_r', 7),
        ('consumption', 'exchange_r', 8),
        ('census', 'households', 1), ('census', 'age_15_64', 2), ('census', 'men', 3), ('census', 'indigenous', 4),
        ('census', 'immigrants', 5), ('census', 'acceptable_materials', 6), ('census', 'house', 7),
        ('census', 'apartment', 8), ('census', 'wall_masonry', 9), ('census', 'wall_concrete', 10),
        ('census', 'roof_concrete', 11), ('census', 'roof_metal', 12)) AS t(model, feature, idx)
)
SELECT m.model, m.line_no AS cluster, list(CAST(replace(m.value, ',', '.') AS DOUBLE) ORDER BY p.idx) AS vector
FROM medoids m JOIN positions p ON p.model = m.model AND p.feature = m.feature
GROUP BY m.model, m.line_no
