-- uses: outcome_definition
SELECT site, site || '_' || patid AS syn_pt_id, diagnosisid, admit_date, dx, ccsr_category
FROM diagnosis
JOIN (SELECT DISTINCT i10_code, ccsr_category FROM outcome_definition) ON i10_code = dx
WHERE ccsr_category IS NOT NULL
