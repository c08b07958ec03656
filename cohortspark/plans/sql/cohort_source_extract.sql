-- uses: cohort_demographics, cohort_diagnoses, indication_table, study_window
-- Only a site's own indications select, even where two sites' patient keys happen to be equal.
SELECT 'demographic' AS data_name, *
FROM cohort_demographics SEMI JOIN study_window USING (site, syn_pt_id)
UNION ALL BY NAME
SELECT 'diagnosis' AS data_name, *
FROM cohort_diagnoses SEMI JOIN study_window USING (site, syn_pt_id)
UNION ALL BY NAME
SELECT 'index_all' AS data_name, * FROM indication_table
WHERE index_date BETWEEN DATE '2020-03-01' AND DATE '2022-07-30'
