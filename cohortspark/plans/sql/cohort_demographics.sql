-- uses: study_window
SELECT site, site || '_' || patid AS syn_pt_id, birth_date, race, hispanic, sex
FROM demographic
WHERE site || '_' || patid IN (SELECT syn_pt_id FROM study_window)
