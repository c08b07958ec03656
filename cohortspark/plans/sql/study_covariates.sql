-- uses: age_years, latest_demographics, patient_outcome, cohort_comorbidity, rx_indications
SELECT syn_pt_id, i.site, i.index_date, sex, race_ethnicity, age_as_of_index,
       coalesce(age_band, 'unknown') AS age_as_of_index_group, cci_score, cci_category,
       EXISTS (FROM encounter e
               WHERE e.site || '_' || e.patid = i.syn_pt_id AND e.enc_type IN ('IP', 'EI')
                 AND e.admit_date BETWEEN i.index_date - 1 AND i.index_date + 16) AS hospitalized,
       EXISTS (FROM rx_indications r
               WHERE r.syn_pt_id = i.syn_pt_id
                 AND r.index_date BETWEEN i.index_date AND i.index_date + 5) AS treated,
       EXISTS (FROM immunization v
               WHERE v.site || '_' || v.patid = i.syn_pt_id AND starts_with(v.vx_code, 'COV')
                 AND v.vx_admin_date <= i.index_date - 14) AS vaccinated,
       pasc_yn
FROM covid_index_event i
JOIN latest_demographics USING (syn_pt_id)
JOIN age_years USING (syn_pt_id)
JOIN patient_outcome USING (syn_pt_id)
JOIN cohort_comorbidity USING (syn_pt_id)
LEFT JOIN age_bands ON round_even(age_as_of_index, 0) BETWEEN youngest AND oldest
