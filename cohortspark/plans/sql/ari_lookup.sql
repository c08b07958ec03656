SELECT site, site || '_' || patid AS syn_pt_id, diagnosisid, admit_date, dx, vocabulary_id,
       concept_name
FROM diagnosis
JOIN (
    SELECT *
    FROM ari_mapping
    QUALIFY row_number() OVER (
        PARTITION BY concept_code ORDER BY vocabulary_id = 'ICD10CM' DESC, vocabulary_id) = 1
) ON concept_code = dx
