SELECT site, result_date - (isodow(result_date) - 1)::INT AS week_start,
       count(DISTINCT lab_result_cm_id) AS tests,
       count(DISTINCT lab_result_cm_id)
           FILTER (result_qual IN ('POSITIVE', 'DETECTED', 'PRESUMPTIVE POSITIVE')) AS positives,
       positives / tests AS positivity
FROM lab_result_cm
WHERE result_date IS NOT NULL
  AND lab_loinc IN (SELECT concept_code FROM covid_tests WHERE test_type IN ('Ag', 'PCR'))
GROUP BY site, week_start
