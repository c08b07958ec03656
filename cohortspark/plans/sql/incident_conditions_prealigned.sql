-- uses: align_to_index, outcome_definition
SELECT syn_pt_id, pasc_name_simple,
       min(-index_to_admit) AS days_incidence, min(admit_date) AS date_incidence,
       year(min(admit_date))::INT AS year_incidence, month(min(admit_date))::INT AS month_incidence
FROM align_to_index
JOIN outcome_definition ON i10_code = dx
WHERE pasc_name_simple IS NOT NULL AND (index_to_admit >= 8 OR -index_to_admit BETWEEN 31 AND 180)
GROUP BY syn_pt_id, pasc_name_simple
HAVING min(-index_to_admit) > 0
