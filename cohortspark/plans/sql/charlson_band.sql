-- uses: covid_index_event, cohort_comorbidity
SELECT site, cci_category, count(*) AS patients
FROM covid_index_event
JOIN cohort_comorbidity USING (syn_pt_id)
GROUP BY ALL
