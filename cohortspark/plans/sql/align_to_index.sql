-- uses: covid_index_event
SELECT DISTINCT syn_pt_id, admit_date, dx, index_date,
       (admit_date - index_date)::INT AS days_from_index,
       (index_date - admit_date)::INT AS index_to_admit
FROM diagnosis d
JOIN covid_index_event ON syn_pt_id = d.site || '_' || d.patid
WHERE admit_date <= DATE '2022-07-30'
