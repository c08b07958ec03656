-- A comorbidity category weighs what its last row says.
SELECT category, arg_max(score, ordinal) AS weight
FROM charlson_mapping
GROUP BY category
