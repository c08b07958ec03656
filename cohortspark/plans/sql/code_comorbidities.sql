-- uses: category_weights
-- The first matching prefix of each code in use.
SELECT used.dx, dx_clean, category, weight AS score
FROM (SELECT DISTINCT dx FROM diagnosis) AS used
JOIN charlson_mapping ON starts_with(used.dx, dx_clean)
JOIN category_weights USING (category)
QUALIFY row_number() OVER (PARTITION BY used.dx ORDER BY ordinal) = 1
