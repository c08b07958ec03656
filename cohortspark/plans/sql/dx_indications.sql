SELECT site, site || '_' || patid AS syn_pt_id, admit_date AS index_date,
       'covid_dx' AS index_type, NULL::VARCHAR AS index_result, enc_type
FROM diagnosis
WHERE dx = 'U07.1'
