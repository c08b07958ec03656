-- uses: outcome_definition
SELECT site, site || '_' || patid AS syn_pt_id, diagnosisid, admit_date, dx
FROM diagnosis
WHERE dx IN (SELECT i10_code FROM outcome_definition)
