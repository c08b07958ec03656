-- uses: study_covariates
SELECT site, count(*) AS patients, sum(pasc_yn)::BIGINT AS observed, sum(stratum_rate) AS expected,
       observed / patients AS crude_rate, observed / nullif(expected, 0) AS standardized_ratio
FROM (
    SELECT *,
           avg(pasc_yn) OVER (PARTITION BY sex, age_as_of_index_group, cci_category) AS stratum_rate
    FROM study_covariates)
GROUP BY site
