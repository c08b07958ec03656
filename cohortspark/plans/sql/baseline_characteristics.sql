-- uses: study_covariates
SELECT characteristic, value_label,
       count(*) FILTER (pasc_yn = 1) AS patients_pasc,
       count(*) FILTER (pasc_yn = 0) AS patients_other,
       patients_pasc / (SELECT nullif(count(*), 0) FROM study_covariates WHERE pasc_yn = 1)
           AS share_pasc,
       patients_other / (SELECT nullif(count(*), 0) FROM study_covariates WHERE pasc_yn = 0)
           AS share_other
FROM (
    SELECT pasc_yn,
           unnest(['site', 'sex', 'race_ethnicity', 'age_as_of_index_group', 'cci_category',
                   'hospitalized', 'treated', 'vaccinated']) AS characteristic,
           unnest([site, sex, race_ethnicity, age_as_of_index_group, cci_category,
                   hospitalized::VARCHAR, treated::VARCHAR, vaccinated::VARCHAR]) AS value_label
    FROM study_covariates)
GROUP BY characteristic, value_label
