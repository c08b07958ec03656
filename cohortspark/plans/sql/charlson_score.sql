-- uses: align_to_index, code_comorbidities
SELECT syn_pt_id, string_agg(category, '|' ORDER BY category) AS categories,
       sum(score)::INT AS cci_score,
       CASE WHEN cci_score >= 4 THEN '4+' WHEN cci_score >= 1 THEN '1-3' WHEN cci_score = 0 THEN '0'
       END AS cci_category
FROM (
    SELECT DISTINCT syn_pt_id, category, score
    FROM align_to_index
    JOIN code_comorbidities USING (dx)
    WHERE admit_date <= index_date)
GROUP BY syn_pt_id
