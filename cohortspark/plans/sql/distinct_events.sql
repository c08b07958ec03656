-- uses: align_to_index, outcome_definition
SELECT DISTINCT syn_pt_id, ccsr_category, admit_date, days_from_index
FROM align_to_index
JOIN outcome_definition ON i10_code = dx
WHERE ccsr_category IS NOT NULL
