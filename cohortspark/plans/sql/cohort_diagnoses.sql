-- uses: study_window
SELECT site, site || '_' || patid AS syn_pt_id, admit_date, dx
FROM diagnosis
WHERE admit_date <= DATE '2022-07-30'
  AND site || '_' || patid IN (SELECT syn_pt_id FROM study_window)
