SELECT site, site || '_' || patid AS syn_pt_id, lab_result_cm_id,
       nullif(lab_loinc, '') AS lab_loinc, result_date,
       nullif(result_qual, '') AS result_qual,
       nullif(result_modifier, '') AS result_modifier,
       coalesce(try_cast(result_num AS FLOAT), sign(result_num) * 'inf'::FLOAT) AS result_num,
       nullif(raw_result, '') AS raw_result
FROM lab_result_cm
