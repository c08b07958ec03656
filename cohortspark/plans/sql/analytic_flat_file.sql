-- uses: covid_index_event, labelled_demographics, patient_outcome, age_bands
SELECT i.site, syn_pt_id, index_date, sex, race_ethnicity, birth_date,
       age_as_of_today, age_as_of_today_group,
       (index_date - birth_date) / 365.2425::DOUBLE AS age_as_of_index,
       coalesce(age_band, 'unknown') AS age_as_of_index_group,
       pasc_yn, subphenotype_name, subphenotype_days, subphenotype_interval
FROM covid_index_event i
JOIN patient_outcome USING (syn_pt_id, index_date)
JOIN labelled_demographics USING (syn_pt_id)
LEFT JOIN age_bands
    ON round_even((index_date - birth_date) / 365.2425::DOUBLE, 0) BETWEEN youngest AND oldest
