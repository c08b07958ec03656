-- uses: first_offset_matrix, covid_index_event
SELECT syn_pt_id, ccsr_category, index_date + first_offset AS first_date,
       row_number() OVER (PARTITION BY syn_pt_id ORDER BY first_offset, ccsr_category) = 1
           AS is_earliest
FROM first_offset_matrix
JOIN covid_index_event USING (syn_pt_id)
