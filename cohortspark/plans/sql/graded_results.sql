-- Every lab result in the layout of an indication, with its test code.
SELECT site, site || '_' || patid AS syn_pt_id, result_date AS index_date, 'lab' AS index_type,
       if(result_qual IN ('POSITIVE', 'DETECTED', 'PRESUMPTIVE POSITIVE'), 'positive', 'negative')
           AS index_result,
       NULL::VARCHAR AS enc_type, lab_loinc
FROM lab_result_cm
