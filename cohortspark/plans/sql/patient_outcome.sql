-- uses: covid_index_event, first_offset_matrix, primary_subphenotype
SELECT syn_pt_id, index_date,
       (syn_pt_id IN (SELECT syn_pt_id FROM first_offset_matrix WHERE first_offset > 30))::INT
           AS pasc_yn,
       subphenotype_name, subphenotype_days, subphenotype_interval
FROM covid_index_event
LEFT JOIN primary_subphenotype USING (syn_pt_id)
