-- uses: dx_indications, graded_results
SELECT * FROM dx_indications
UNION ALL
SELECT * EXCLUDE (lab_loinc)
FROM graded_results
-- LOINC codes of SARS-CoV-2 tests.
WHERE lab_loinc IN (
    '94306-8', '94307-6', '94308-4', '94309-2', '94310-0', '94311-8', '94312-6', '94313-4',
    '94314-2', '94315-9', '94316-7', '94500-6', '94502-2', '94509-7', '94510-5', '94511-3',
    '94531-1', '94532-9', '94533-7', '94534-5', '94558-4', '94559-2', '94565-9', '94640-0',
    '94641-8', '94642-6', '94643-4', '94645-9', '94646-7')
