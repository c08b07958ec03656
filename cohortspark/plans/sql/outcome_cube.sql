-- uses: analytic_flat_file
SELECT site, sex, race_ethnicity, age_as_of_index_group,
       count(DISTINCT syn_pt_id) AS patients,
       count(DISTINCT syn_pt_id) FILTER (pasc_yn = 1) AS pasc_patients,
       pasc_patients / patients AS pasc_share
FROM analytic_flat_file
WHERE sex IS NOT NULL
GROUP BY CUBE (site, sex, race_ethnicity, age_as_of_index_group)
HAVING patients > 0
