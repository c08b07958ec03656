-- uses: charlson_score, age_years
SELECT syn_pt_id, cci_score,
       CASE WHEN age_as_of_index IS NULL THEN -111
            ELSE least(greatest(floor(age_as_of_index / 10) - 4, 0), 4)::INT
       END AS age_score,
       cci_score + age_score AS cci_score_age_based,
       CASE WHEN cci_score_age_based >= 4 THEN '4+'
            WHEN cci_score_age_based >= 1 THEN '1-3'
            WHEN cci_score_age_based = 0 THEN '0'
       END AS cci_category_age_based
FROM charlson_score
LEFT JOIN age_years USING (syn_pt_id)
