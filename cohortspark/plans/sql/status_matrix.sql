-- uses: first_offset_matrix, outcome_categories
SELECT syn_pt_id, ccsr_category,
       CASE WHEN first_offset > 30 THEN 1 WHEN first_offset < -7 THEN -1 ELSE 0 END AS status
FROM (
    SELECT syn_pt_id, unnest((SELECT list(ccsr_category) FROM outcome_categories)) AS ccsr_category
    FROM (SELECT DISTINCT syn_pt_id FROM first_offset_matrix))
LEFT JOIN first_offset_matrix USING (syn_pt_id, ccsr_category)
