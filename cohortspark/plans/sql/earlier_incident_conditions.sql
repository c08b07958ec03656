-- uses: outcome_definition
-- New conditions as they stood with only the rows loaded before March 2022.
WITH known_diagnoses AS (
    SELECT *, site || '_' || patid AS syn_pt_id
    FROM diagnosis
    WHERE loaded_at < TIMESTAMPTZ '2022-03-01 00:00:00+00' AND admit_date <= DATE '2022-07-30'
), signs AS (
    SELECT syn_pt_id, admit_date AS sign_date, enc_type, enc_type IN ('IP', 'EI') AS suffices
    FROM known_diagnoses
    WHERE dx = 'U07.1'
    UNION ALL
    SELECT site || '_' || patid, result_date, NULL, true
    FROM lab_result_cm
    WHERE loaded_at < TIMESTAMPTZ '2022-03-01 00:00:00+00'
      AND result_qual IN ('POSITIVE', 'DETECTED', 'PRESUMPTIVE POSITIVE')
      AND lab_loinc IN (SELECT concept_code FROM covid_tests WHERE test_type = 'Ag')
), cohort AS (
    SELECT syn_pt_id, min(sign_date) AS index_date
    FROM signs
    WHERE sign_date BETWEEN DATE '2020-03-01' AND DATE '2022-07-30'
    GROUP BY syn_pt_id
    HAVING bool_or(suffices)
        OR count(DISTINCT sign_date) FILTER (enc_type IN ('AV', 'ED', 'TH', 'OA')) > 1
)
SELECT syn_pt_id, ccsr_category, min(admit_date - index_date)::INT AS old_days,
       min(admit_date) AS old_date
FROM known_diagnoses
JOIN cohort USING (syn_pt_id)
JOIN outcome_definition ON i10_code = dx
WHERE ccsr_category IS NOT NULL
  AND (admit_date - index_date <= -8 OR admit_date - index_date BETWEEN 31 AND 180)
GROUP BY syn_pt_id, ccsr_category
HAVING old_days > 0
