-- uses: graded_results
SELECT * EXCLUDE (lab_loinc)
FROM graded_results
WHERE lab_loinc IN (SELECT concept_code FROM covid_tests WHERE test_type = 'Ag')
