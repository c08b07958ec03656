SELECT site, site || '_' || patid AS syn_pt_id, diagnosisid, enc_type, admit_date, dx, dx_source
FROM diagnosis
