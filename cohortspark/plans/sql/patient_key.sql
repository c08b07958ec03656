-- uses: patient_rows
SELECT DISTINCT site, patid, site || '_' || patid AS syn_pt_id
FROM patient_rows
WHERE patid IS NOT NULL
