-- uses: first_offset_matrix, onset_intervals
SELECT syn_pt_id, ccsr_category AS subphenotype_name, first_offset AS subphenotype_days,
       interval_label AS subphenotype_interval
FROM first_offset_matrix
JOIN onset_intervals ON first_offset BETWEEN first_day AND last_day
QUALIFY row_number() OVER (PARTITION BY syn_pt_id ORDER BY first_offset, ccsr_category) = 1
