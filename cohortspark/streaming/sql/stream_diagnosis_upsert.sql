SELECT site, diagnosisid, site || '_' || patid AS syn_pt_id, admit_date, dx, dx_source, loaded_at
FROM diagnosis
QUALIFY row_number() OVER (PARTITION BY site, diagnosisid ORDER BY loaded_at DESC) = 1
