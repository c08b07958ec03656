-- uses: study_window, cohort_definition
SELECT *
FROM study_window
WHERE (index_type = 'covid_dx' OR index_result = 'positive')
  AND syn_pt_id IN (SELECT syn_pt_id FROM cohort_definition)
