-- uses: code_comorbidities
SELECT DISTINCT site || '_' || patid AS syn_pt_id, dx, dx_clean, category, score
FROM diagnosis
JOIN code_comorbidities USING (dx)
WHERE patid IS NOT NULL
