-- uses: covid_index_event, charlson_score
-- Every cohort patient's score and band, 0 for those without a comorbidity.
SELECT syn_pt_id, coalesce(cci_score, 0) AS cci_score,
       if(categories IS NULL, '0', cci_category) AS cci_category
FROM covid_index_event
LEFT JOIN charlson_score USING (syn_pt_id)
